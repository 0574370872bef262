"""Queries that run each streaming job until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators.classifiers import (
    CategoryClassifier,
    LogisticRegression,
    TrainingSet,
)
from newsloom.operators.kmeans import Centres, compute_category_centroids
from newsloom.operators.labelled_text import WORDS_AND_PAIRS, label_articles
from newsloom.queries import inputs
from newsloom.session import materialize
from newsloom.sources.folder import JobFolder
from newsloom.sources.tables import read_table, read_table_stream
from newsloom.streaming import articles, chat, totals


def stream_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the article stream, emitting each distinct article exactly once."""
    article_stream = read_table_stream(spark, data_dir, "articles")
    return articles.distinct_articles(
        article_stream, JobFolder.fresh(spark, "distinct_articles")
    ).catch_up()


def stream_feed_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and clean articles as feed lines arrive."""
    folder = JobFolder.fresh(spark, "feed_cleaning")
    lines = read_table_stream(spark, data_dir, "feed_lines")
    return articles.build_feed_cleaning_job(
        lines, inputs.load_cleaning_lexicon(spark, data_dir), folder
    ).catch_up()


def stream_feed_categorization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the full archive, then categorise incoming articles with the saved classifier."""
    folder = JobFolder.fresh(spark, "feed_categorization")
    stop_words = inputs.load_stop_words(spark, data_dir)
    labelled = label_articles(
        inputs.read_repartitioned_table(spark, data_dir, "articles")
    )
    vectors, vocabulary = WORDS_AND_PAIRS.fit_vectors(
        labelled.rows, stop_words, ["label"]
    )
    training_set = TrainingSet(materialize(vectors), vocabulary.size, balanced=True)
    model = CategoryClassifier.fit(
        LogisticRegression(), training_set, vocabulary, list(labelled.sizes)
    )
    model.save(folder.child("classifier"))

    classifier = CategoryClassifier.load(folder.child("classifier"))
    lines = read_table_stream(spark, data_dir, "feed_lines")
    return articles.build_feed_categorization_job(
        lines, classifier, stop_words, folder
    ).catch_up()


def stream_cluster_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the cluster size and inertia for each saved category centroid as vectors arrive."""
    folder = JobFolder.fresh(spark, "cluster_totals")
    _, centroids = compute_category_centroids(
        inputs.load_categorized_points(spark, data_dir)
    )
    centroids.save(folder)
    vectors = read_table_stream(spark, data_dir, "article_vectors")
    return totals.cluster_totals(vectors, Centres.load(folder), folder).catch_up()


def stream_article_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each article's rating count and mean, handling late and duplicate ratings."""
    rating_stream = read_table_stream(spark, data_dir, "ratings")
    return totals.article_ratings(
        rating_stream, JobFolder.fresh(spark, "article_ratings")
    ).catch_up()


def stream_interest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each conversation's interests, counting a question only after it is answered."""
    messages = read_table_stream(spark, data_dir, "chat_messages")
    return chat.interest_profiles(
        messages, JobFolder.fresh(spark, "interest_profiles")
    ).catch_up()


def stream_card_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each catalogue card's displays as assistant messages arrive."""
    folder = JobFolder.fresh(spark, "card_counts")
    messages = read_table_stream(spark, data_dir, "chat_messages")
    return chat.card_counts(
        messages, read_table(spark, data_dir, "news_cards"), folder
    ).catch_up()
