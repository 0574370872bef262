"""Partitioning helpers: parallelism for small inputs, size-checked broadcasts and salted joins."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, when

from newsloom.sources.folder import JobFolder

MAX_BROADCAST_ROWS = 500_000
HOT_KEY_ROWS = 50_000
RUN_ROWS = 10_000
HOT_KEY_SAMPLE = 0.01
TASK_BYTES = 32 << 20
PARALLEL_SHARDS = 8
SALT = "_salt"
_MAX_HOT_KEYS = 1000
_SALTS_PER_TASK = 4


def task_count(spark: SparkSession) -> int:
    """Return the default parallelism, or the configured number of shuffle partitions if higher."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(int(shuffle_partitions or 0), spark.sparkContext.defaultParallelism)


def shard_count_for_rows(n_rows: int, min_rows: int, max_rows: int) -> int:
    """Return the shard count for model fitting, targeting ``min_rows`` to ``max_rows`` per shard.

    The count depends only on the data, so the fitted model is independent of the cluster size.
    """
    return max(
        2,
        min(PARALLEL_SHARDS, math.ceil(n_rows / min_rows)),
        math.ceil(n_rows / max_rows),
    )


def stored_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the source files and checkpoints of ``rows``."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = 0
    for leaf in map(leaves.apply, range(leaves.size())):
        node_name = leaf.nodeName()
        if node_name == "LogicalRelation":
            total_bytes += int(str(leaf.stats().sizeInBytes()))
        elif (
            node_name == "LogicalRDD"
            and (checkpoint_path := leaf.rdd().getCheckpointFile()).isDefined()
        ):
            total_bytes += JobFolder(rows.sparkSession, checkpoint_path.get()).size()
    return total_bytes


def task_count_for_inputs(*inputs: DataFrame, growth: int = 1) -> int:
    """Return ``task_count``, increased if needed to limit each task to ``TASK_BYTES`` of stored input.

    ``growth`` is the factor by which the data expands within a task.
    """
    return max(
        task_count(inputs[0].sparkSession),
        math.ceil(growth * sum(map(stored_bytes, inputs)) / TASK_BYTES),
    )


def repartition_by_keys(rows: DataFrame, *keys: str, growth: int = 1) -> DataFrame:
    """Repartition ``rows`` by ``keys`` across all tasks, before work that is expensive for the input size."""
    return rows.repartition(task_count_for_inputs(rows, growth=growth), *keys)


def group_by_shard(rows: DataFrame, shard_col: str, n_tasks: int) -> GroupedData:
    """Group by the int column ``shard_col``, assigning consecutive shards to consecutive partitions."""
    # Re-alias the columns to avoid ambiguity when both sides of a cogroup come from the same DataFrame.
    return (
        rows.toDF(*rows.columns).repartitionById(n_tasks, shard_col).groupBy(shard_col)
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a table of a few small files across all cores; return larger tables unchanged."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    if len(rows.inputFiles()) >= n_cores or stored_bytes(rows) > n_cores * TASK_BYTES:
        return rows
    return rows.repartition(n_cores, *keys)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Mark a narrow DataFrame for broadcast, or return it unchanged if it exceeds ``MAX_BROADCAST_ROWS``."""
    collected = rows.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if collected.num_rows > MAX_BROADCAST_ROWS:
        return rows
    return broadcast(rows.sparkSession.createDataFrame(collected, rows.schema))


def join_lookup(
    facts: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join with a narrow ``lookup``, using a broadcast join if it is small and ``salted_join`` otherwise."""
    hinted = broadcast_if_small(lookup)
    return (
        salted_join(facts, lookup, key, salt_by, how)
        if hinted is lookup
        else facts.join(hinted, key, how)
    )


def repeat_rows(rows: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``index_col``.

    Copies are generated in chunks distributed across tasks, so a very large count does not cause skew.
    """
    chunks = rows.filter(f"{count_col} > 0").selectExpr(
        "*", f"explode(sequence(1, {count_col}, {RUN_ROWS})) AS _run"
    )
    index_expr = f"explode(sequence(_run, least({count_col}, _run + {RUN_ROWS - 1}))) AS {index_col}"
    return repartition_by_keys(chunks, *chunks.columns).selectExpr(
        *rows.columns, index_expr
    )


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the values of ``key`` with too many rows for one task, estimated from a sample.

    A hot key omitted from the capped list holds under 0.1% of the rows. The list only affects
    partitioning and never changes a result.
    """
    sample = rows.select(key).dropna().sample(HOT_KEY_SAMPLE, seed=0)
    return find_hot_keys_from_counts(
        sample.groupBy(key).count(), key, col("count") / HOT_KEY_SAMPLE
    )


def find_hot_keys_from_counts(key_counts: DataFrame, key: str, size: Column) -> list:
    """Like ``find_hot_keys``, for a table that already has each key's row count in ``size``."""
    largest = (
        key_counts.filter(size >= HOT_KEY_ROWS)
        .orderBy(size.desc())
        .limit(_MAX_HOT_KEYS)
    )
    return [row[key] for row in largest.select(key).collect()]


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    hot: Sequence | None = None,
) -> DataFrame:
    """Inner- or left-join ``facts`` with a ``lookup`` that has few rows per key, salting hot keys.

    Fact rows with a hot key are distributed across all tasks by a hash of ``salt_by``, and only those
    keys' lookup rows are replicated. Pass ``hot`` to skip ``find_hot_keys`` if they are already known.
    """
    hot = find_hot_keys(facts, key) if hot is None else hot
    if not hot:
        return facts.join(lookup, key, how)
    salted_facts = salt_facts(facts, key, salt_by, hot)
    salted_lookup = salt_lookup(lookup, key, hot)
    return salted_facts.join(salted_lookup, [key, SALT], how).drop(SALT)


def salt_facts(facts: DataFrame, key: str, salt_by: str, hot: Sequence) -> DataFrame:
    """Add a salt column, derived from a hash of ``salt_by`` for hot keys and 0 for all other keys."""
    return facts.withColumn(SALT, pmod(F.hash(salt_by), _salt_count(facts, key, hot)))


def salt_lookup(lookup: DataFrame, key: str, hot: Sequence) -> DataFrame:
    """Replicate the rows of each hot key once for every salt that ``salt_facts`` can assign."""
    return lookup.withColumn(
        SALT, explode(sequence(lit(0), _salt_count(lookup, key, hot) - 1))
    )


def _salt_count(rows: DataFrame, key: str, hot: Sequence) -> Column:
    return when(
        col(key).isin(list(hot)), _SALTS_PER_TASK * task_count(rows.sparkSession)
    ).otherwise(1)
