"""Streaming aggregations per article and per cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from newsloom.operators.kmeans import Centres
from newsloom.operators.points import filter_valid_points
from newsloom.operators.ratings import is_valid
from newsloom.sources.batch_table import BatchTable
from newsloom.sources.folder import JobFolder
from newsloom.streaming.job import StreamJob


def article_ratings(rating_log: DataFrame, folder: JobFolder) -> StreamJob:
    """Build a job that maintains each article's rating count, mean rating and latest rating time.

    Deduplication has no watermark so that arbitrarily late ratings count exactly once. As a result,
    the state store retains every rating ID.
    """
    ratings = (
        rating_log.filter(is_valid()).drop("user_id").dropDuplicates(["rating_id"])
    )
    totals = ratings.groupBy("article_id").agg(
        count("*").alias("n_ratings"),
        avg("rating").alias("mean_rating"),
        F.max("rated_at").alias("last_rated_at"),
    )
    schema = "article_id bigint, n_ratings bigint, mean_rating double, last_rated_at timestamp_ntz"
    return StreamJob(
        totals, BatchTable(folder.child("article_ratings"), schema, keys=["article_id"])
    )


def cluster_totals(
    vectors: DataFrame, centroids: Centres, folder: JobFolder
) -> StreamJob:
    """Build a job that assigns vectors to fixed centroids and maintains each cluster's size and inertia."""
    clusters = centroids.assign(filter_valid_points(vectors)).groupBy("cluster")
    totals = clusters.agg(
        expr("count(*) AS n_points"), expr("sum(distance * distance) AS inertia")
    )
    schema = "cluster int, n_points bigint, inertia double"
    return StreamJob(
        totals, BatchTable(folder.child("cluster_totals"), schema, keys=["cluster"])
    )
