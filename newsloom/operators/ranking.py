"""Ranking and running totals that avoid shuffling an entire group into one partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
)

from newsloom.functions.vectors import constant_array
from newsloom.session import materialize

STRETCH_LENGTH = 65_536
# monotonically_increasing_id stores the row number in the low bits and the partition ID in the high bits.
_ROW_BITS = 33


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle, so even a huge group shuffles few rows.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {n}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Column | str
) -> DataFrame:
    """Return the row with the highest ``version`` per key, using partial aggregation before the shuffle."""
    values = struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(max_by(values, version).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(df.columns)


def add_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number in the total order ``order_by``, using a range sort and partition offsets."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    preceding_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    )
    offsets = constant_array(list(accumulate(preceding_sizes, initial=1)), "bigint")
    return sorted_df.withColumn(
        output_col, offsets[partition_id] + col(output_col) % 2**_ROW_BITS
    )


def add_running_totals(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add the running total of each amount per ``group_col``, including the current row.

    Each group is split into range buckets on the first ``order_by`` column, which must be an integer.
    Buckets are summed in parallel, then offset by the totals of the preceding buckets.
    """
    bucket_keys = [group_col, "_stretch"]
    bucketed = df.withColumns(
        {"_stretch": expr(f"{order_by[0]} div {STRETCH_LENGTH}"), **amounts}
    )
    running_window = (
        Window.partitionBy(bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_window = (
        Window.partitionBy(group_col)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    bucket_totals = bucketed.groupBy(bucket_keys).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    offsets = bucket_totals.select(
        *bucket_keys,
        count("*").over(offset_window).alias("_earlier"),
        struct(
            *(F.sum(name).over(offset_window).alias(name) for name in amounts)
        ).alias("_carried"),
    ).filter("_earlier > 0")
    return (
        bucketed.withColumns(
            {name: F.sum(name).over(running_window) for name in amounts}
        )
        .join(offsets, bucket_keys, "left")
        .withColumns(
            {name: expr(f"{name} + coalesce(_carried.{name}, 0)") for name in amounts}
        )
        .drop("_stretch", "_earlier", "_carried")
    )
