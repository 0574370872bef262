"""The ingestion job: load JSON feed files into a table of article records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from newsloom.operators.feed import LoadedFeed, load_strictly, load_with_fallback
from newsloom.session import run_concurrently
from newsloom.sources.folder import JobFolder
from newsloom.sources.json_files import read_feed


def run_feed_loading(
    spark: SparkSession, feed_path: str, output_path: str, strict: bool
) -> LoadedFeed:
    """Load the files under ``feed_path`` into the tables ``records`` and ``files``.

    With ``strict``, one malformed line rejects its whole file. Otherwise JSON arrays are also accepted,
    and valid lines are recovered from corrupt files. ``files`` records each file's load status.
    """
    lines = read_feed(spark, feed_path)
    loaded = load_strictly(lines) if strict else load_with_fallback(lines)
    folder = JobFolder(spark, output_path)
    records, files = run_concurrently(
        spark,
        partial(folder.write_table, "records", loaded.records),
        partial(folder.write_table, "files", loaded.files),
    )
    return LoadedFeed(records, files)
