"""A resumable pipeline for corpus preparation, feature extraction and clustering."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from newsloom.functions.text import plain_words
from newsloom.operators.corpus import prepare_corpus
from newsloom.operators.feed import parse_records
from newsloom.operators.kmeans import N_CLUSTERS, fit_kmeans
from newsloom.operators.tfidf import Vocabulary
from newsloom.plans.clustering import write_keywords
from newsloom.plans.features import SVD_FEATURES, write_svd_features
from newsloom.session import cached, materialize
from newsloom.sources.folder import JobFolder
from newsloom.sources.json_files import read_feed
from newsloom.sources.tables import ARTICLE_FIELDS

log = logging.getLogger(__name__)

CORPUS_TABLE = "corpus"
LABELS_TABLE = "labels"
LABELLED_CORPUS_FILE = "labelled_corpus.csv"


def run_feed_chain(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    lexicon: DataFrame,
    stop_words: DataFrame,
    k: int = N_CLUSTERS,
) -> DataFrame:
    """Build the clustered corpus from JSON Lines files. ``article_id`` is the line number in the feed.

    A stage is complete once its final output is written, and the next stage reads only persisted data.
    Rerunning with the same ``output_path`` skips completed stages and reruns a partially written one.
    """
    folder = JobFolder(spark, output_path)
    corpus_folder = _run_or_reuse_stage(
        folder.child("preparation"),
        CORPUS_TABLE,
        partial(_write_corpus, feed_path, lexicon),
    )
    documents = corpus_folder.read_table(CORPUS_TABLE).withColumn(
        "terms", plain_words("combined_text")
    )

    write_features = partial(
        write_svd_features, documents=documents, stop_words=stop_words
    )
    features_folder = _run_or_reuse_stage(
        folder.child("features"), SVD_FEATURES, write_features
    )
    points = features_folder.read_table(SVD_FEATURES).select("article_id", "features")

    clusters_folder = _run_or_reuse_stage(
        folder.child("clusters"), LABELS_TABLE, partial(_write_labels, points, k)
    )
    labelled = documents.join(clusters_folder.read_table(LABELS_TABLE), "article_id")

    _run_or_reuse_stage(
        folder.child("reports"),
        LABELLED_CORPUS_FILE,
        partial(_write_reports, labelled, features_folder),
    )
    return labelled.drop("terms")


def _run_or_reuse_stage(
    folder: JobFolder, final_output: str, write_stage: Callable[[JobFolder], object]
) -> JobFolder:
    """Return the folder of the stage's completed attempt, running ``write_stage`` in a new one if needed."""
    if completed_attempt := folder.finished_attempt(final_output):
        log.info("Reusing %s.", completed_attempt.root)
        return completed_attempt
    attempt = folder.new_attempt()
    write_stage(attempt)
    return attempt


def _write_corpus(feed_path: str, lexicon: DataFrame, folder: JobFolder) -> None:
    lines = read_feed(folder.spark, feed_path)
    parsed = materialize(
        parse_records(lines).select("line_id", "is_record", *ARTICLE_FIELDS)
    )
    folder.write_figures(
        "skipped.txt", {"Skipped lines": parsed.filter("NOT is_record").count()}
    )
    articles = parsed.filter("is_record").selectExpr(
        "line_id AS article_id", *ARTICLE_FIELDS
    )
    folder.write_table(CORPUS_TABLE, prepare_corpus(articles, lexicon))


def _write_labels(points: DataFrame, k: int, folder: JobFolder) -> None:
    with cached(points):
        centroids = fit_kmeans(points, k)
        centroids.save(folder)
        folder.write_table(LABELS_TABLE, centroids.assign(points).drop("features"))


def _write_reports(labelled: DataFrame, models: JobFolder, folder: JobFolder) -> None:
    write_keywords(folder, labelled, "cluster", Vocabulary.load(models))
    folder.write_csv(LABELLED_CORPUS_FILE, labelled.drop("terms"))
