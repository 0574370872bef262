"""SparkSession setup, the shared checkpoint directory, and checkpointing and caching helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings only affect performance and reliability, never results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Local property identifying a thread's innermost ``materialize_and_clean_up`` scope. Each scope tracks its checkpoints.
_CHECKPOINT_SCOPE_KEY = "newsloom.scope"
_checkpoints_by_scope: dict[str, list[str]] = {}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings; master and resources come from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def build_local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session for development, tuned for short jobs and a small heap."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": "12g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn768m -XX:MetaspaceSize=512m"
        " -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "2m",
        "spark.sql.icu.caseMappings.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("newsloom", {**local_settings, **(settings or {})})
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_shared_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="newsloom-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss.

    Upstream shuffle files are cleaned up immediately. Spark would otherwise keep them until the
    next garbage collection, so they would accumulate during an iterative fit.
    """
    get_shared_checkpoint_dir(rows.sparkSession)
    # Use a separate query plan so that no other action can be reading the shuffles being cleaned up.
    isolated_df = rows.select("*")
    checkpointed_df = isolated_df.checkpoint()
    isolated_df.rdd.cleanShuffleDependencies()
    if (
        scope_paths := _checkpoints_by_scope.get(
            rows.sparkSession.sparkContext.getLocalProperty(_CHECKPOINT_SCOPE_KEY)
        )
    ) is not None:
        scope_paths.append(_location(checkpointed_df))
    return checkpointed_df


def materialize_and_clean_up(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df``, then delete the intermediate checkpoints it created."""
    sc = SparkSession.active().sparkContext
    scope_id = uuid.uuid4().hex
    outer_scope_id, _checkpoints_by_scope[scope_id] = (
        sc.getLocalProperty(_CHECKPOINT_SCOPE_KEY),
        [],
    )
    sc.setLocalProperty(_CHECKPOINT_SCOPE_KEY, scope_id)
    try:
        df = build_df()
    finally:
        sc.setLocalProperty(_CHECKPOINT_SCOPE_KEY, outer_scope_id)
        scope_paths = _checkpoints_by_scope.pop(scope_id)
    checkpointed_df = materialize(df)
    for checkpoint_path in scope_paths:
        _delete_checkpoint(checkpointed_df.sparkSession, checkpoint_path)
    return checkpointed_df


class IterationCheckpoint:
    """Checkpoints the state of an iterative fit, keeping only the latest version on disk."""

    def __init__(self):
        self._location = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete the checkpoint created by the previous call."""
        spark = rows.sparkSession
        checkpointed_df = materialize(rows)
        if self._location is not None:
            _delete_checkpoint(spark, self._location)
        self._location = _location(checkpointed_df)
        return checkpointed_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across the iterations of a fit, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently, up to ``max_workers`` if set, and return their results in order."""
    with ThreadPoolExecutor(max_workers=max_workers or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _location(checkpointed_df: DataFrame) -> str:
    return (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )


def _delete_checkpoint(spark: SparkSession, checkpoint_path: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_path)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
