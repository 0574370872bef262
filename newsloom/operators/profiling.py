"""Data profiling: null counts, duplicates, category sizes and text lengths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnull

from newsloom.functions.text import word_count
from newsloom.functions.vectors import fingerprint
from newsloom.operators.cleaning import N_MAIN_CATEGORIES, count_by_category
from newsloom.operators.ranking import add_row_number


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null count, with the total row count and the duplicate count over ``columns``."""
    # Detect duplicates by row hash and null flags to avoid shuffling the text.
    null_flags = (isnull(name).alias(name) for name in columns)
    signatures = df.select(
        fingerprint(f"struct({', '.join(columns)})").alias("_fingerprint"), *null_flags
    )
    signature_counts = signatures.groupBy(signatures.columns).agg(
        count("*").alias("_copies")
    )
    totals = signature_counts.selectExpr(
        "coalesce(sum(_copies), 0) AS n_rows",
        "coalesce(sum(_copies - 1), 0) AS n_duplicate_rows",
        *(
            f"coalesce(sum(_copies) FILTER (WHERE {name}), 0) AS {name}"
            for name in columns
        ),
    )
    per_column = totals.unpivot(
        ["n_rows", "n_duplicate_rows"], list(columns), "column_name", "n_null"
    )
    return per_column.select("column_name", "n_null", "n_rows", "n_duplicate_rows")


def rank_categories(df: DataFrame, top_n: int = N_MAIN_CATEGORIES) -> DataFrame:
    """Return each category's article count, rank and share, flagging the ``top_n`` largest."""
    ranked = add_row_number(
        count_by_category(df), [desc("n_articles"), "category"], "rank"
    )
    total = ranked.agg(F.sum("n_articles")).scalar()
    return ranked.select(
        "category",
        "n_articles",
        col("rank").cast("int"),
        (col("n_articles") / total).alias("share"),
        (col("rank") <= top_n).alias("is_kept"),
    )


def sketch_categories(articles: DataFrame) -> DataFrame:
    """Estimate the median word count and distinct headline count per category using mergeable sketches.

    The median has a rank error of at most 0.1%. The distinct count has a standard error below 1%.
    """
    sketch_input = articles.filter("category IS NOT NULL").select(
        "category",
        word_count("short_description").alias("words"),
        # The HLL sketch ignores empty strings, so hash the headlines to include them.
        expr("if(headline IS NULL, NULL, xxhash64(headline)) AS headline"),
    )
    return sketch_input.groupBy("category").agg(
        expr("count(*) AS n_articles"),
        expr("percentile_approx(words, 0.5, 1000) AS median_words"),
        expr("hll_sketch_estimate(hll_sketch_agg(headline, 14)) AS distinct_headlines"),
    )


def summarize_corpus(corpus: DataFrame) -> DataFrame:
    """Return a one-row summary of corpus size, word counts and, if present, categories."""
    # The exact median keeps one counter per distinct word count, not one value per row.
    summary = corpus.selectExpr(
        "count(*) AS total_articles",
        "avg(word_count) AS mean_words",
        "median(word_count) AS median_words",
        "min(word_count) AS min_words",
        "max(word_count) AS max_words",
    )
    if "category" not in corpus.columns:
        return summary
    category_stats = count_by_category(corpus).selectExpr(
        """struct(int(count(*)) AS n_categories,
                  min(struct(-n_articles, category)).category AS top_category)"""
    )
    combined = summary.withColumn("categories", category_stats.scalar())
    return combined.select(*summary.columns, "categories.*")


def histogram(df: DataFrame, column: str, n_bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram over an integer column's range, including empty bins."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    bins = df.sparkSession.range(0 if low is None else n_bins, numPartitions=1)
    # Double the bounds so that padding a single-value range by 0.5 stays in integer arithmetic.
    padding = int(low == high)
    start = 2 * (low or 0) - padding
    width = 2 * ((high or 0) - (low or 0) + padding)
    bin_index = expr(
        f"least({n_bins} * (2L * {column} - {start}) div {width}, {n_bins - 1}) AS id"
    )
    return bins.join(df.groupBy(bin_index).count(), "id", "left").selectExpr(
        "int(id) AS bin",
        f"{start} / 2 + id * {width} / {2 * n_bins} AS bin_start",
        f"{start} / 2 + (id + 1) * {width} / {2 * n_bins} AS bin_end",
        "coalesce(count, 0) AS n_articles",
    )
