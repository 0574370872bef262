"""Training data preparation for language models: filtering, deduplication, search and tokenization.

Nothing else in the library depends on this package. Its operators follow these conventions:

- A document is identified by the composite key of id and text. Rows that match on both get the same
  result; rows that share only the id are different documents.
- Other columns pass through unchanged, regardless of name. An input column with the same name as
  an output column is overwritten.
- Empty input produces an empty result with the usual schema.
"""
