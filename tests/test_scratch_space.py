"""Iterative fits must not accumulate shuffle files from earlier iterations."""

import time
from pathlib import Path

from newsloom.session import materialize


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_materialize_cleans_up_shuffle_files(spark):
    files_before = list_shuffle_files(spark)
    df = spark.range(1000).repartition(3).groupBy("id").count().repartition(2)
    materialized_df = materialize(df)
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files(spark) - files_before
    assert sorted(materialized_df.collect()) == sorted(df.collect())
