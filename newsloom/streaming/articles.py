"""Streaming jobs for articles and feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from newsloom.functions.text import article_text, classifier_text
from newsloom.operators.classifiers import CategoryClassifier
from newsloom.operators.cleaning import handle_missing_values
from newsloom.operators.corpus import MIN_WORDS, clean_texts
from newsloom.operators.feed import line_records, parse_records
from newsloom.operators.labelled_text import WORDS_AND_PAIRS
from newsloom.operators.tfidf import compute_tfidf_vectors
from newsloom.sources.batch_table import BatchTable
from newsloom.sources.folder import JobFolder
from newsloom.sources.tables import ARTICLE_FIELDS
from newsloom.streaming.job import StreamJob


def distinct_articles(articles: DataFrame, folder: JobFolder) -> StreamJob:
    """Build a job that deduplicates and appends articles with content, however late duplicates arrive.

    No watermark can bound that delay, so the state store keeps only a 32-byte digest per article.
    """
    filled_df = handle_missing_values(articles.select(*ARTICLE_FIELDS))
    hashed_df = filled_df.selectExpr(
        "*", "unhex(sha2(to_json(struct(*)), 256)) AS digest"
    )
    schema = (
        "link string, headline string, category string, short_description string,"
        " authors string, date date"
    )
    return StreamJob(
        hashed_df.dropDuplicates(["digest"]),
        BatchTable(folder.child("articles"), schema),
    )


def get_malformed_counts_table(folder: JobFolder) -> BatchTable:
    """Return the table where ``build_feed_cleaning_job`` records malformed line counts per micro-batch."""
    return BatchTable(folder.child("malformed"), "n_lines bigint, n_malformed bigint")


def build_feed_cleaning_job(
    lines: DataFrame, lexicon: DataFrame, folder: JobFolder
) -> StreamJob:
    """Build a job that parses and cleans feed lines, appending articles of at least ``MIN_WORDS`` words."""

    def clean_batch(parsed_df: DataFrame, batch_id: int) -> DataFrame:
        counts_df = parsed_df.selectExpr(
            "count(*) AS n_lines", "count_if(NOT is_record) AS n_malformed"
        )
        get_malformed_counts_table(folder).write(counts_df, batch_id)
        cleaned_df = clean_texts(parsed_df.filter("is_record"), "line_id", lexicon)
        return cleaned_df.filter(f"word_count >= {MIN_WORDS}")

    columns = "line_id", "is_record", "category", "headline", "short_description"
    schema = (
        "line_id bigint, category string, processed_title string, processed_content string,"
        " word_count int"
    )
    table = BatchTable(folder.child("corpus"), schema)
    return StreamJob(parse_records(lines).select(*columns), table, clean_batch)


def build_feed_categorization_job(
    lines: DataFrame,
    classifier: CategoryClassifier,
    stop_words: DataFrame,
    folder: JobFolder,
) -> StreamJob:
    """Build a job that appends a predicted category for each feed article with a headline and a description."""

    def categorize_batch(batch_df: DataFrame, _batch_id: int) -> DataFrame:
        documents = WORDS_AND_PAIRS.terms(batch_df, "line_id", stop_words)
        keys = ["line_id", "category"]
        return classifier.predict(
            compute_tfidf_vectors(
                documents, keys, classifier.vocabulary, sublinear=True
            )
        )

    complete_df = line_records(lines).dropna(subset=["headline", "short_description"])
    texts_df = complete_df.select(
        "line_id", "category", classifier_text(article_text()).alias("text")
    )
    table = BatchTable(
        folder.child("predictions"), "line_id bigint, category string, predicted string"
    )
    return StreamJob(texts_df, table, categorize_batch)
