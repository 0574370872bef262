"""Vocabularies and TF-IDF weights for documents that have an array column ``terms``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, explode_outer, expr, sqrt

from newsloom.functions.vectors import sparse_vector
from newsloom.operators import partitioning
from newsloom.sources.folder import JobFolder

# Exploding documents into one row per term takes many times the memory of the original text.
_TERM_ROW_GROWTH = 8


@dataclass(frozen=True)
class VocabularyLimits:
    """Keep the ``max_terms`` most frequent terms among those within the document frequency limits."""

    max_terms: int
    min_documents: int
    max_document_percent: int = 100


CLUSTERING_LIMITS = VocabularyLimits(
    max_terms=5000, min_documents=5, max_document_percent=85
)


@dataclass(frozen=True)
class Vocabulary:
    """The fitted terms, indexed from 0 in alphabetical order."""

    terms: DataFrame
    size: int

    TABLE = "vocabulary"
    SCHEMA = "term string, term_index int, df bigint, occurrences bigint, idf double"

    def save(self, folder: JobFolder) -> None:
        folder.write_table(self.TABLE, self.terms.coalesce(1))

    @classmethod
    def load(cls, folder: JobFolder) -> Vocabulary | None:
        """Load the vocabulary saved in ``folder``, or return None if there is none."""
        if not folder.has(cls.TABLE):
            return None
        terms = folder.read_table(cls.TABLE, cls.SCHEMA)
        return cls(terms, terms.count())

    def lookup(self) -> DataFrame:
        """Return the terms as a lookup table, marked for broadcast if it is small enough."""
        terms = self.terms.select("term", "term_index", "idf")
        return (
            broadcast(terms) if self.size <= partitioning.MAX_BROADCAST_ROWS else terms
        )


def fit_vocabulary(
    documents: DataFrame, limits: VocabularyLimits, stop_words: DataFrame | None = None
) -> Vocabulary:
    """Keep the most frequent terms, breaking ties alphabetically. The document count includes empty ones."""
    n_documents = documents.count()
    # Explode each document's terms followed by its distinct terms, so one aggregation by term
    # yields both occurrence count and document frequency without shuffling the documents.
    exploded = documents.selectExpr("size(terms) AS n", "terms").selectExpr(
        "n", "posexplode(concat(terms, array_distinct(terms))) AS (at, term)"
    )
    counts = exploded.groupBy("term").agg(
        expr("count_if(at >= n) AS df"), expr("count_if(at < n) AS occurrences")
    )
    max_documents = n_documents * limits.max_document_percent // 100
    counts = counts.filter(col("df").between(limits.min_documents, max_documents))
    if stop_words is not None:
        counts = counts.join(stop_words.toDF("term"), "term", "left_anti")
    top_terms = (
        counts.orderBy(desc("occurrences"), "term").limit(limits.max_terms).toArrow()
    )
    indexed = top_terms.sort_by("term").append_column(
        "term_index", [range(top_terms.num_rows)]
    )
    terms = documents.sparkSession.createDataFrame(indexed).selectExpr(
        "term",
        "int(term_index) AS term_index",
        "df",
        "occurrences",
        f"1 + ln({1 + n_documents} / (1 + df)) AS idf",
    )
    return Vocabulary(terms, top_terms.num_rows)


def compute_tfidf_weights(
    documents: DataFrame,
    keys: Sequence[str],
    vocabulary: Vocabulary,
    sublinear: bool = False,
) -> DataFrame:
    """Return ``(*keys, term, weight)`` per document and vocabulary term, L2-normalized per document.

    ``keys`` identify a document and may include pass-through columns.
    """
    raw_weights = _compute_raw_weights(documents, keys, vocabulary, sublinear, "inner")
    l2_norm = sqrt(F.sum(expr("weight * weight")).over(Window.partitionBy(*keys)))
    return raw_weights.select(*keys, "term", (col("weight") / l2_norm).alias("weight"))


def compute_tfidf_vectors(
    documents: DataFrame,
    keys: Sequence[str],
    vocabulary: Vocabulary,
    sublinear: bool = False,
) -> DataFrame:
    """Return ``(*keys, features)`` with one L2-normalized sparse vector per document, including empty ones."""
    raw_weights = _compute_raw_weights(documents, keys, vocabulary, sublinear, "left")
    entry_expr = "if(weight IS NULL, NULL, struct(term_index AS key, weight AS value))"
    aggregated = raw_weights.groupBy(*keys).agg(
        expr(f"sort_array(collect_list({entry_expr})) AS entries"),
        expr("sqrt(sum(weight * weight)) AS length"),
    )
    normalized = aggregated.withColumn(
        "entries",
        expr("transform(entries, e -> struct(e.key, e.value / length AS value))"),
    )
    return normalized.select(
        *keys, sparse_vector("entries", max(vocabulary.size, 1)).alias("features")
    )


def _compute_raw_weights(
    documents: DataFrame,
    keys: Sequence[str],
    vocabulary: Vocabulary,
    sublinear: bool,
    how: str,
) -> DataFrame:
    # This is the only shuffle: counting and normalization both stay within a document's partition.
    by_document = partitioning.repartition_by_keys(
        documents.select(*keys, "terms"), *keys, growth=_TERM_ROW_GROWTH
    )
    terms = by_document.select(*keys, explode_outer("terms").alias("term"))
    terms_with_idf = terms.join(vocabulary.lookup(), "term", how)
    tf_expr = "1 + ln(count(*))" if sublinear else "count(*)"
    return terms_with_idf.groupBy(*keys, "term", "term_index", "idf").agg(
        expr(f"({tf_expr}) * idf AS weight")
    )
