"""Row-level cleaning: top categories, missing values and exact duplicates."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, desc, expr, transform

from newsloom.functions.vectors import constant_array
from newsloom.sources.tables import require_columns

N_MAIN_CATEGORIES = 15


def count_by_category(df: DataFrame) -> DataFrame:
    """Return ``(category, n_articles)`` for each non-null category, without normalizing names."""
    return (
        df.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(expr("count(*) AS n_articles"))
    )


def get_top_categories(df: DataFrame, n: int = N_MAIN_CATEGORIES) -> dict[str, int]:
    """Return row counts for the ``n`` largest categories in code-point order, which also breaks ties."""
    top_categories = (
        count_by_category(df).orderBy(desc("n_articles"), "category").limit(n)
    )
    return dict(sorted(top_categories.collect()))


def in_categories(categories: Iterable[str]) -> Column:
    """Build a filter on ``category`` that supports predicate pushdown."""
    return col("category").isin(list(categories))


def category_index(categories: Iterable[str]) -> Column:
    """Return the 0-based index of a row's category in ``categories``."""
    names = constant_array(categories, "string")
    return (array_position(names, col("category")) - 1).cast("int")


def one_hot_category(categories: Iterable[str]) -> Column:
    """One-hot encode ``category`` as an array with one element per entry in ``categories``."""
    names = constant_array(categories, "string")
    return transform(names, lambda name: name.eqNullSafe(col("category")).cast("int"))


def handle_missing_values(
    df: DataFrame, content_col: str = "short_description"
) -> DataFrame:
    """Drop rows with null content, then fill null strings with '' and null numbers with 0. Dates stay null."""
    require_columns(df, content_col)
    return df.dropna(subset=[content_col]).fillna("").fillna(0)


def deduplicate_with_counts(df: DataFrame, key: str = "article_id") -> DataFrame:
    """Deduplicate on all columns except ``key``, keeping the lowest key and the row count as ``n_copies``."""
    value_cols = [name for name in df.columns if name != key]
    deduplicated = df.groupBy(value_cols).agg(
        F.min(key).alias(key), count("*").alias("n_copies")
    )
    return deduplicated.select(*df.columns, "n_copies")


def select_existing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that are missing from ``df``."""
    return df.select([name for name in columns if name in df.columns])
