"""Schemas and batch and streaming readers for the news site's source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ARTICLE_TEXT_FIELDS = ("link", "headline", "category", "short_description", "authors")
ARTICLE_FIELDS = (*ARTICLE_TEXT_FIELDS, "date")

SCHEMAS = {
    "articles": "article_id bigint, link string, headline string, category string,"
    " short_description string, authors string, date date",
    "feed_lines": "line_id bigint, file_name string, line string",
    "article_vectors": "article_id bigint, features array<float>",
    "category_guesses": "article_id bigint, tagger string, guess string",
    "readers": "user_id bigint, preferred_categories array<string>",
    "ratings": "rating_id bigint, user_id bigint, article_id bigint, rating int,"
    " rated_at timestamp_ntz",
    "chat_messages": "conv_id bigint, turn bigint, user_id bigint, role string, content string,"
    " reply_to bigint, http_status int, sent_at timestamp_ntz, logged_at timestamp_ntz",
    "news_cards": "card_id bigint, category string, title string, description string,"
    " source string, image string",
    "stop_words": "word string, list_name string",
    "word_forms": "form string, lemma string, word_class string",
    "word_vectors": "word string, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 4096
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    # The streaming file source only accepts directories and globs. The braces turn the name into
    # a glob, which matches either a single file or a directory.
    glob_pattern = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(glob_pattern)


def require_columns(df: DataFrame, *columns: str) -> None:
    """Fail fast with a ValueError if ``df`` is missing any of the required columns."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValueError(
            f"The input lacks the required columns {missing}; it has {df.columns}."
        )
