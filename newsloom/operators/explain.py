"""Summarize groups of articles: sizes, keywords, frequent words and category distribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    expr,
    format_string,
    inline,
    lit,
    replace,
    sort_array,
    struct,
    translate,
    when,
)

from newsloom.operators.lexicon import count_words
from newsloom.operators.ranking import top_n_per_group
from newsloom.session import materialize

N_KEYWORDS = 10
N_CLOUD_WORDS = 100


def count_by_group(df: DataFrame, group_col: str) -> DataFrame:
    return df.groupBy(group_col).agg(count("*").alias("n_articles")).orderBy(group_col)


def get_top_keywords(
    weights: DataFrame, group_col: str, n: int = N_KEYWORDS
) -> DataFrame:
    """Return ``(group_col, rank, term, score)`` for each group's top ``n`` terms by total weight.

    Scores are rounded to six decimals for ranking, so that summation order cannot affect ties.
    """
    scores = weights.groupBy(group_col, "term").agg(F.sum("weight").alias("score"))
    ranked = top_n_per_group(
        scores, [group_col], [F.round("score", 6).desc(), "term"], n
    )
    return ranked.select(group_col, "rank", "term", "score")


def collect_keywords(keywords: DataFrame, group_col: str) -> DataFrame:
    """Return ``(group_col, keywords)`` with each group's top terms in rank order."""
    return keywords.groupBy(group_col).agg(
        expr("sort_array(collect_list(struct(rank, term))).term AS keywords")
    )


def format_keyword_lines(
    keywords: DataFrame, group_col: str, prefix: str = "Cluster "
) -> DataFrame:
    """Format one report line per group, sorted by group, such as 'Cluster 0: photo, style'."""
    line = format_string(f"{prefix}%s: %s", group_col, array_join("keywords", ", "))
    ordered = collect_keywords(keywords, group_col).orderBy(group_col)
    return ordered.select(translate(line, "\r\n", "  ").alias("line"))


def compute_word_cloud(
    documents: DataFrame,
    group_col: str,
    stop_words: DataFrame | None = None,
    n: int = N_CLOUD_WORDS,
) -> DataFrame:
    """Return each group's most frequent ``words``, with weights normalized by the group's highest count."""
    counts = count_words(documents, "words", group_col)
    if stop_words is not None:
        counts = counts.join(stop_words, "word", "left_anti")
    top_words = top_n_per_group(counts, [group_col], [desc("occurrences"), "word"], n)
    weight = col("occurrences") / F.max("occurrences").over(
        Window.partitionBy(group_col)
    )
    return top_words.select(
        group_col, "rank", "word", "occurrences", weight.alias("weight")
    )


def compute_category_distribution(df: DataFrame, cluster_col: str) -> DataFrame:
    """Return ``(cluster_col, category, n_points, share)``, including zero counts. Assumes few clusters."""
    counts = materialize(
        df.filter("category IS NOT NULL").groupBy(cluster_col, "category").count()
    )
    sizes = counts.groupBy(cluster_col).agg(F.sum("count").alias("size"))
    all_sizes = sizes.agg(collect_list(struct(cluster_col, "size"))).scalar()
    by_category = counts.groupBy("category").agg(
        expr(f"map_from_entries(collect_list(struct({cluster_col}, count))) AS counts")
    )
    cells = by_category.withColumn("sizes", all_sizes).select(
        "category", "counts", inline("sizes")
    )
    return cells.selectExpr(
        cluster_col,
        "category",
        f"coalesce(counts[{cluster_col}], 0) AS n_points",
        f"coalesce(counts[{cluster_col}], 0) / size AS share",
    )


def pivot_to_csv_lines(
    cells: DataFrame, index_col: str, pivot_col: str, value_col: str
) -> DataFrame:
    """Pivot a dense table of ``cells`` to CSV: a header, then one line per ``index_col`` value, columns sorted.

    Text output supports any number of columns, including names that differ only in case.
    """

    def escape_field(name: str) -> Column:
        text = col(name).cast("string")
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike('[",\r\n]'), quoted).otherwise(text)

    header = cells.select(
        lit(None).alias("row"),
        lit(index_col).alias("title"),
        pivot_col,
        escape_field(pivot_col).alias("field"),
    )
    fields = header.distinct().union(
        cells.select(
            index_col, escape_field(index_col), pivot_col, escape_field(value_col)
        )
    )
    lines = fields.groupBy("row", "title").agg(
        sort_array(collect_list(struct(pivot_col, "field"))).alias("fields")
    )
    return lines.orderBy("row").select(
        concat_ws(",", "title", "fields.field").alias("line")
    )
