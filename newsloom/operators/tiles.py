"""Pairwise comparison of vectors within each cell, in tiles of bounded size.

Pairs are never materialized as rows. A tile co-locates at most a few thousand queries and candidates in
one task, where a kernel compares them with a matrix product and emits a few rows per point.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import expr, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.operators.partitioning import broadcast_if_small, task_count_for_inputs

TILE_ROWS = 8192

Kernel = Callable[[pa.Table, pa.Table], pa.Table | dict]


def apply_to_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    keys: list[str],
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Cogroup both sides by tile and apply ``kernel``, which must return the columns of ``schema``.

    A tile is identified by the integer column ``tile`` together with ``keys``. Consecutive tiles go to
    consecutive partitions, which balances the load better than hash-partitioning a few large tiles.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    n_tasks = task_count_for_inputs(queries, candidates)

    def apply_kernel(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        if any(
            pc.count(side["features"]).as_py() == 0
            for side in (tile_queries, tile_candidates)
        ):
            return arrow_schema.empty_table()
        return (
            pa.table(kernel(tile_queries, tile_candidates))
            .select(arrow_schema.names)
            .cast(arrow_schema)
        )

    def group_by_tile(df: DataFrame) -> GroupedData:
        # Re-alias the columns to avoid ambiguity when both sides come from the same DataFrame.
        with_task = df.toDF(*df.columns).withColumn(
            "task", expr(f"int(pmod(tile, {n_tasks}))")
        )
        return with_task.repartitionById(n_tasks, "task").groupBy("task", "tile", *keys)

    return (
        group_by_tile(queries)
        .cogroup(group_by_tile(candidates))
        .applyInArrow(apply_kernel, schema)
    )


def compare_in_cells(
    queries: DataFrame, candidates: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    """Compare each query with every candidate in its ``cell``, covering each pair in exactly one tile.

    Both sides have ``id``, an integer ``cell`` and ``features``. A cell with too many rows on either side is
    sharded by id.
    """
    cell_rows = queries.selectExpr("cell", "true AS is_query").union(
        candidates.selectExpr("cell", "false")
    )
    shard_counts = cell_rows.groupBy("cell").agg(
        expr(f"int(ceil(count_if(is_query) / {TILE_ROWS})) AS query_shards"),
        expr(f"int(ceil(count_if(NOT is_query) / {TILE_ROWS})) AS member_shards"),
    )
    oversized_cells = broadcast_if_small(
        shard_counts.where("bigint(query_shards) * member_shards > 1")
    )

    first_tile = pmod("cell", lit(2**31))
    tile = first_tile + expr(
        "bigint(query_shard) * coalesce(member_shards, 1) + member_shard"
    )

    def assign_tiles(df: DataFrame, *shard_columns: Column) -> DataFrame:
        sharded = df.join(oversized_cells, "cell", "left").select("*", *shard_columns)
        return sharded.select(*df.columns, tile.alias("tile"))

    queries = assign_tiles(
        queries, _assign_shard("query", "id"), _explode_shards("member")
    )
    candidates = assign_tiles(
        candidates, _explode_shards("query"), _assign_shard("member", "id")
    )
    return apply_to_tiles(queries, candidates, ["cell"], kernel, schema)


def _assign_shard(side: str, key: str) -> Column:
    return expr(f"pmod(hash({key}), coalesce({side}_shards, 1)) AS {side}_shard")


def _explode_shards(side: str) -> Column:
    return expr(f"explode(sequence(0, coalesce({side}_shards, 1) - 1)) AS {side}_shard")
