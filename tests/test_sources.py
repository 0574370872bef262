"""Tests for reading and writing files. All text data is synthetic."""

import gzip
import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from newsloom.session import materialize, get_shared_checkpoint_dir
from newsloom.sources.folder import JobFolder, read_csv

SPECIAL_CHARS = '",\\\n\r\t #\x00a\N{ZERO WIDTH NO-BREAK SPACE}\N{LINE SEPARATOR}'
EDGE_CASE_TEXT_STRATEGY = (
    st.none() | st.text(SPECIAL_CHARS, max_size=6) | st.text(max_size=6)
)


@settings(
    max_examples=8,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    database=None,
)
@given(
    rows=st.lists(
        st.tuples(EDGE_CASE_TEXT_STRATEGY, EDGE_CASE_TEXT_STRATEGY),
        min_size=60,
        max_size=80,
    )
)
def test_csv_round_trip_preserves_arbitrary_text(spark, rows):
    folder = JobFolder.fresh(spark, "csv")
    first, last = (pa.array(column, pa.string()) for column in zip(*rows))
    df = spark.createDataFrame(
        pa.table({"id": range(len(rows)), "first": first, "last": last})
    )
    folder.write_csv("texts.csv", df)
    actual = sorted(read_csv(spark, folder.path("texts.csv"), df.schema).collect())
    assert actual == [(i, a or None, b or None) for i, (a, b) in enumerate(rows)]


def test_caller_provided_folder_rejects_overwrite(folder):
    folder.write_matrix("model", np.eye(5))
    with pytest.raises(PySparkException, match="already exists"):
        folder.write_matrix("model", np.eye(2))
    assert (folder.read_matrix("model") == np.eye(5)).all()


def test_fresh_job_folder_allows_overwrite(spark):
    folder = JobFolder.fresh(spark, "job")
    for n_rows in (5, 2):
        folder.write_csv("ids.csv", spark.range(n_rows))
    assert sorted(read_csv(spark, folder.path("ids.csv"), "id bigint").collect()) == [
        (0,),
        (1,),
    ]


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    materialize(spark.range(3))
    assert spark.conf.get("spark.checkpoint.dir", "") in get_shared_checkpoint_dir(
        spark
    )
    assert JobFolder(spark, get_shared_checkpoint_dir(spark)).names()
    assert JobFolder.fresh(spark, "job").root.startswith(
        get_shared_checkpoint_dir(spark)
    )


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
