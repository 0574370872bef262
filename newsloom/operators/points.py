"""Operators on points: the valid ``(article_id, features)`` rows of a feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first

from newsloom.functions.vectors import DIMENSIONS, fingerprint, is_complete
from newsloom.operators.partitioning import find_hot_keys_from_counts, salted_join


def filter_valid_points(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Return the rows whose vector has exactly ``dimensions`` finite values."""
    return vectors.filter(is_complete("features", dimensions)).select(
        "article_id", "features"
    )


def join_category(
    points: DataFrame, articles: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each point's ``category`` from its article."""
    return points.join(articles.select("article_id", "category"), "article_id", how)


def deduplicate_points(points: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate points, returning ``fingerprint``, lowest ``id``, ``weight`` (row count) and ``features``."""
    return points.groupBy(
        *group_cols, fingerprint("features").alias("fingerprint")
    ).agg(
        F.min("article_id").alias("id"),
        count("*").alias("weight"),
        first("features").alias("features"),
    )


def expand_to_duplicates(
    points: DataFrame, distinct_points: DataFrame, results: DataFrame | None = None
) -> DataFrame:
    """Map every point to the ``id`` of its deduplicated point, joining any ``results`` for that id."""
    lookup = distinct_points.select("fingerprint", "id")
    if results is not None:
        lookup = lookup.join(results, "id", "left")
    fingerprints = points.select(
        "article_id", fingerprint("features").alias("fingerprint")
    )
    hot_keys = find_hot_keys_from_counts(distinct_points, "fingerprint", col("weight"))
    return salted_join(
        fingerprints, lookup, "fingerprint", "article_id", hot=hot_keys
    ).drop("fingerprint")


def check_alignment(articles: DataFrame, vectors: DataFrame) -> DataFrame:
    """Full-join articles and vectors by id and add a ``status``: 'ok' or the failure reason."""
    flagged_articles = articles.selectExpr(
        "article_id", "category", "true AS has_article"
    )
    flagged_vectors = vectors.withColumn("is_complete", is_complete("features"))
    return flagged_articles.join(flagged_vectors, "article_id", "full").selectExpr(
        "article_id",
        """CASE WHEN has_article IS NULL THEN 'no_article'
                WHEN is_complete IS NULL THEN 'no_vector'
                WHEN NOT is_complete THEN 'bad_vector'
                ELSE 'ok' END AS status""",
        "category",
        "features",
    )


def compute_mean_vectors(
    df: DataFrame, group_col: str, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return ``(group_col, features)`` with the element-wise mean of each group's vectors."""
    mean_exprs = ", ".join(f"sum(features[{i}]) / count(*)" for i in range(dimensions))
    return df.groupBy(group_col).agg(expr(f"array({mean_exprs}) AS features"))
