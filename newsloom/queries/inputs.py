"""Shared query inputs derived from the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.functions.json_text import as_file_line
from newsloom.functions.text import article_text, plain_words
from newsloom.operators import lexicon, tfidf
from newsloom.operators.corpus import prepare_corpus
from newsloom.operators.partitioning import spread
from newsloom.operators.points import filter_valid_points, join_category
from newsloom.operators.ranking import add_row_number
from newsloom.sources.folder import JobFolder
from newsloom.sources.tables import read_table


def read_repartitioned_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table and repartition it across all cores, for queries with expensive per-row work."""
    df = read_table(spark, data_dir, name)
    return spread(df, df.columns[0])


def load_article_tokens(
    spark: SparkSession, data_dir: str, output_col: str = "words"
) -> DataFrame:
    """Return ``article_id``, ``category`` and the headline and description tokens in ``output_col``."""
    tokens = plain_words(article_text()).alias(output_col)
    return read_repartitioned_table(spark, data_dir, "articles").select(
        "article_id", "category", tokens
    )


def load_stop_words(
    spark: SparkSession, data_dir: str, list_name: str = "vectorizer"
) -> DataFrame:
    return lexicon.get_stop_list(read_table(spark, data_dir, "stop_words"), list_name)


def load_cleaning_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    stop_words = read_table(spark, data_dir, "stop_words")
    return lexicon.build_cleaning_lexicon(
        stop_words, read_table(spark, data_dir, "word_forms")
    )


def load_archive_terms_and_vocabulary(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, tfidf.Vocabulary]:
    """Return each article's ``terms`` and the clustering vocabulary fitted on all articles."""
    documents = load_article_tokens(spark, data_dir, "terms")
    stop_words = load_stop_words(spark, data_dir)
    return documents, tfidf.fit_vocabulary(
        documents, tfidf.CLUSTERING_LIMITS, stop_words
    )


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_points(
        read_repartitioned_table(spark, data_dir, "article_vectors")
    )


def load_points_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid points with their article's ``category``, which is null if no article matches."""
    return join_category(
        points(spark, data_dir), read_table(spark, data_dir, "articles")
    )


def load_categorized_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_points_with_category(spark, data_dir).filter("category IS NOT NULL")


def export_articles(
    folder: JobFolder, data_dir: str, compression: str | None = None
) -> str:
    """Write the articles as JSON Lines, the batch jobs' input format, and return the path."""
    folder.write_json(
        "articles.json",
        read_repartitioned_table(folder.spark, data_dir, "articles"),
        compression,
    )
    return folder.path("articles.json")


def export_corpus(folder: JobFolder, data_dir: str) -> str:
    """Write the prepared corpus as CSV, the feature job's input format, and return the path."""
    articles = read_table(folder.spark, data_dir, "articles")
    folder.write_csv(
        "prepared.csv",
        prepare_corpus(articles, load_cleaning_lexicon(folder.spark, data_dir)),
    )
    return folder.path("prepared.csv")


def export_feed(folder: JobFolder, data_dir: str) -> tuple[str, DataFrame]:
    """Write the feed as text files. Return the path and a mapping from the jobs' ``article_id`` to ``line_id``."""
    lines = add_row_number(
        read_table(folder.spark, data_dir, "feed_lines"), ["line_id"], "article_id"
    )
    folder.write_lines("feed.json", lines.select(as_file_line("line")))
    return folder.path("feed.json"), lines.select("article_id", "line_id")
