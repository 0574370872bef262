"""Check the checkpoint cleanup that lets a density search leave only its final result on disk."""

import numpy as np
from pyspark import cloudpickle
from newsloom.session import (
    run_concurrently,
    materialize_and_clean_up,
    materialize,
    get_shared_checkpoint_dir,
)
from newsloom.sources.folder import JobFolder


def list_checkpoints(spark):
    return set(JobFolder(spark, get_shared_checkpoint_dir(spark)).names())


def test_removes_only_intermediate_checkpoints(spark):
    input_df = materialize(spark.range(10))
    checkpoints_before = list_checkpoints(spark)
    result_df = materialize_and_clean_up(
        lambda: run_concurrently(
            spark,
            lambda: materialize_and_clean_up(
                lambda: materialize(input_df.filter("id < 4"))
            ),
        )[0]
    )
    assert len(list_checkpoints(spark) - checkpoints_before) == 1
    assert (input_df.count(), result_df.count()) == (10, 4)


def test_materialize_is_picklable():
    assert cloudpickle.loads(cloudpickle.dumps(materialize)).__name__ == "materialize"
