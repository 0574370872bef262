"""Streaming jobs and incremental merges must match the batch result after crashes and restarts."""

from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from newsloom.operators.kmeans import compute_category_centroids
from newsloom.plans.article_store import ArticleStore
from newsloom.plans.reader_interests import ReaderInterests
from newsloom.queries import chat_sql, corpus_sql, inputs, streams_sql
from newsloom.sources.batch_table import BatchTable
from newsloom.sources.tables import read_table, read_table_stream, table_path
from newsloom.streaming import articles, chat, totals
from tests.comparing import assert_tables_equal, run_sql


class SimulatedCrash(Exception):
    pass


@contextmanager
def crashing_after_writes(n_writes):
    """Simulate a crash right after a job's n-th table write, before it can record its progress."""
    original_write = BatchTable.write
    written_batches = []

    def write_then_crash(table, rows, batch):
        original_write(table, rows, batch)
        written_batches.append(batch)
        if len(written_batches) == n_writes:
            raise SimulatedCrash("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchTable, "write", write_then_crash)
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped on purpose"
        ):
            yield


def distinct_articles(spark, data_dir, rows, folder):
    return articles.distinct_articles(rows, folder)


def cleaned_feed(spark, data_dir, rows, folder):
    return articles.build_feed_cleaning_job(
        rows, inputs.load_cleaning_lexicon(spark, data_dir), folder
    )


def cluster_totals(spark, data_dir, rows, folder):
    _, centroids = compute_category_centroids(
        inputs.load_categorized_points(spark, data_dir)
    )
    return totals.cluster_totals(rows, centroids, folder)


def article_ratings(spark, data_dir, rows, folder):
    return totals.article_ratings(rows, folder)


def interest_profiles(spark, data_dir, rows, folder):
    return chat.interest_profiles(rows, folder)


def card_counts(spark, data_dir, rows, folder):
    return chat.card_counts(rows, read_table(spark, data_dir, "news_cards"), folder)


STREAM_CASES = {
    distinct_articles: ("articles", streams_sql.STREAM_DISTINCT_ARTICLES),
    cleaned_feed: ("feed_lines", streams_sql.STREAM_FEED_CLEANING),
    cluster_totals: ("article_vectors", streams_sql.STREAM_CLUSTER_TOTALS),
    article_ratings: ("ratings", streams_sql.STREAM_ARTICLE_RATINGS),
    interest_profiles: ("chat_messages", streams_sql.STREAM_INTEREST_PROFILES),
    card_counts: ("chat_messages", streams_sql.STREAM_CARD_COUNTS),
}


@pytest.mark.parametrize("build", STREAM_CASES)
def test_stream_recovers_from_restarts_and_crash(
    spark, awkward_dir, tmp_path, folder, build
):
    table_name, expected_sql = STREAM_CASES[build]
    source_table = pq.read_table(table_path(awkward_dir, table_name))
    input_dir = tmp_path / f"{table_name}.parquet"
    input_dir.mkdir()
    job = build(
        spark, awkward_dir, read_table_stream(spark, str(tmp_path), table_name), folder
    )

    def write_input_file(part):
        pq.write_table(
            source_table.take(list(range(part, source_table.num_rows, 3))),
            input_dir / f"{part}.parquet",
        )

    write_input_file(0)
    job.catch_up()
    write_input_file(1)
    with crashing_after_writes(1):
        job.catch_up()
    write_input_file(2)
    assert_tables_equal(job.catch_up().toArrow(), run_sql(expected_sql, awkward_dir))
    assert job.table.batches() == [0, 1, 2]


def test_malformed_lines_are_counted(spark, awkward_dir, folder):
    cleaned_feed(
        spark, awkward_dir, read_table_stream(spark, awkward_dir, "feed_lines"), folder
    ).catch_up()
    file_stats = run_sql(corpus_sql.LOAD_FEED_STRICT, awkward_dir).to_pandas()
    counts = articles.get_malformed_counts_table(folder).read().collect()
    assert counts == [(file_stats.n_lines.sum(), file_stats.n_bad.sum())]


@pytest.mark.parametrize("n_writes", [3, 4])
def test_reader_interests_resume_and_ignore_replayed_batches(
    spark, awkward_dir, folder, n_writes
):
    messages_df = read_table(spark, awkward_dir, "chat_messages")
    profiles = ReaderInterests(folder)
    with crashing_after_writes(n_writes):
        profiles.backfill(messages_df)
    profiles.backfill(messages_df)
    profiles.apply(messages_df, batch=2)
    profiles.apply(messages_df, batch=3)
    assert_tables_equal(
        profiles.read().toArrow(), run_sql(chat_sql.MERGE_READER_INTERESTS, awkward_dir)
    )


def test_feed_merge_is_idempotent(spark, awkward_dir, folder):
    store = ArticleStore(folder)
    for _ in range(2):
        store.start_from(read_table(spark, awkward_dir, "articles"))
        store.merge(read_table(spark, awkward_dir, "feed_lines"))
    assert_tables_equal(
        store.read().toArrow(),
        run_sql(corpus_sql.MERGE_FEED_INTO_ARTICLES, awkward_dir),
    )
    assert store.table.folder.read_table("batch-2/*/rows").isEmpty()


def test_batch_table_upserts_across_snapshots(spark, folder):
    table = BatchTable(folder, "key bigint, value int", keys=["key"], snapshot_every=2)
    assert table.read().collect() == []
    for batch in range(4):
        table.write(
            spark.range(batch, batch + 2).selectExpr("id AS key", f"{batch} AS value"),
            batch,
        )
    assert dict(table.read().collect()) == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3}
    assert dict(table.read(before=2).collect()) == {0: 0, 1: 1, 2: 1}
    assert all(
        "batch-2" in path or "batch-3" in path for path in table.read().inputFiles()
    )


def test_uncommitted_batch_is_ignored_and_rewritten(spark, folder):
    table = BatchTable(folder, "id bigint")
    no_marker_writer = spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(folder.child("batch-0").new_attempt().path("rows"))
    assert table.read().count() == 0
    table.write(spark.range(3), 0)
    table.write(spark.range(9), 0)
    assert table.read().count() == 3
