"""Text cleaning and tokenization using Spark's built-in expressions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    get,
    lit,
    lower,
    md5,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    substring,
    transform,
)

# Match Unicode whitespace so that non-breaking spaces also separate words.
WHITE_SPACE = r"\p{IsWhite_Space}"

# Patterns removed during cleaning: single-line HTML tags, URLs and non-letter characters.
HTML_TAG_PATTERN = r"<[^\n>]*+>"
URL_PATTERN = rf"(?:http|www)[^{WHITE_SPACE}]+"
NON_LETTER_PATTERN = rf"[^a-zA-Z{WHITE_SPACE}]+"

# Contractions that are split into two tokens after the third letter.
CONTRACTIONS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")

MIN_WORD_LETTERS = 3
ITEM_ID_RANGE = 1_000_000


def article_text() -> Column:
    """Concatenate an article's headline and description, skipping nulls."""
    return concat_ws(" ", "headline", "short_description")


def select_text_column(columns: Collection[str]) -> Column:
    """Return the most complete preprocessed text column in ``columns``, falling back to the raw article text."""
    candidates = [
        name for name in ("combined_text", "processed_content") if name in columns
    ]
    return col(candidates[0]) if candidates else article_text()


def strip_tags(text: Column | str) -> Column:
    return regexp_replace(text, HTML_TAG_PATTERN, "")


def strip_addresses(text: Column | str) -> Column:
    return regexp_replace(text, URL_PATTERN, "")


def strip_non_letters(text: Column | str) -> Column:
    """Remove everything but ASCII letters and whitespace. No space is inserted, so "don't" becomes "dont"."""
    return regexp_replace(text, NON_LETTER_PATTERN, "")


def split_words(
    normalized_text: Column | str, min_length: int = MIN_WORD_LETTERS
) -> Column:
    """Tokenize text that contains only lowercase letters and whitespace."""
    return regexp_extract_all(normalized_text, lit(f"[a-z]{{{min_length},}}"), 0)


def plain_words(text: Column | str) -> Column:
    """Tokenize into lowercase words of three or more letters, as the feature jobs do. Null yields no tokens."""
    return split_words(lower(strip_non_letters(coalesce(text, lit("")))))


def corpus_words(text: Column | str) -> Column:
    """Tokenize raw text after stripping HTML tags and URLs. Null yields no tokens."""
    normalized_text = strip_non_letters(
        strip_addresses(strip_tags(lower(coalesce(text, lit("")))))
    )
    prefix_pattern = "|".join(
        rf"{word[:3]}(?={word[3:]}(?![a-z]))" for word in CONTRACTIONS
    )
    return split_words(
        regexp_replace(normalized_text, f"(?<![a-z])({prefix_pattern})", "$1 ")
    )


def classifier_text(text: Column | str) -> Column:
    """Lowercase the text and keep only letters and whitespace. Letters inside tags and URLs are retained."""
    return strip_non_letters(lower(text))


def with_word_pairs(words: str) -> Column:
    """Return the tokens in column ``words`` followed by their space-joined bigrams."""
    next_words = F.slice(words, 2, size(words))
    bigrams = transform(next_words, lambda word, i: concat_ws(" ", get(words, i), word))
    return concat(words, bigrams)


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited tokens. Returns null for null input."""
    return regexp_count(text, lit(f"[^{WHITE_SPACE}]+"))


def item_id(headline: Column | str) -> Column:
    """Return the headline's MD5 digest, interpreted as a 128-bit integer, modulo one million.

    The digest is reduced 32 bits at a time because no Spark numeric type can hold the full value.
    """
    digest = md5(headline)
    remainder = lit(0)
    for start in range(1, 33, 8):
        chunk = conv(substring(digest, start, 8), 16, 10).cast("bigint")
        remainder = (remainder * 2**32 + chunk) % ITEM_ID_RANGE
    return remainder.cast("int")
