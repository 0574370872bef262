"""Approximate nearest neighbour search by inner product, using a kd-tree over stable random projections.

The top levels of the tree partition the vectors into cells, which Spark distributes across tasks;
each task builds the lower levels locally. A query first searches its home cell. The k-th best score
there determines a chi-square search radius, and only the other cells within that radius are probed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from newsloom.llm.batches import build_list_array
from newsloom.llm.kd_tree import KdTree
from newsloom.llm.lookup import LookupTable
from newsloom.llm.projected_search import Projection, TileIndex
from newsloom.operators.partitioning import task_count
from newsloom.operators.ranking import top_n_per_group
from newsloom.operators.sampling import SEED, seeded_uniform
from newsloom.session import materialize

TILE_MEMBERS = 16_384
TILE_QUERIES = 4096
_QUERY_BATCH_SIZE = 512
_SAMPLES_PER_CELL = 8
_FOUND = "query_id bigint, vec_id bigint, score double"


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    confidence: float = 0.95,
    dimensions: int = 8,
    tree_sample: int = 131_072,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    seed: int = SEED,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``query_id, rank, vec_id, score``.

    A true neighbour is found with probability at least ``confidence``; at 1 the search is exhaustive.
    Scores are exact, in double precision, and ties are broken by the smaller id. A query never matches
    its own id. Cell boundaries are fitted on about ``tree_sample`` projected vectors, but every vector
    is indexed; an oversized cell is split into several tiles. The benefit of pruning depends on how
    much closer the neighbours are than the other vectors.

    Rows are dropped if their id is null or their vector is null, zero, or contains a null or non-finite
    value. Shorter vectors are zero-padded. For duplicate ids, the lexicographically smallest vector is kept.
    """
    valid_queries = materialize(
        _filter_valid_vectors(queries, id_column, vector_column)
    )
    # Among duplicates of a vector, only the k + 1 lowest ids can appear in a result.
    valid_candidates = top_n_per_group(
        _filter_valid_vectors(candidates, id_column, vector_column),
        ["vector"],
        ["id"],
        k + 1,
    )
    valid_candidates = materialize(valid_candidates.drop("rank"))
    n_candidates, max_norm, vector_dim = valid_candidates.selectExpr(
        "count(*)", "max(length)", "max(size(vector))"
    ).first()
    vector_dim = max(
        vector_dim or 0, valid_queries.selectExpr("max(size(vector))").first()[0] or 0
    )
    projection = Projection.draw(
        vector_dim, max_norm or 1.0, dimensions, confidence, seed
    )
    index = _CellIndex.build(valid_candidates, n_candidates, projection, tree_sample)

    unbounded_queries = valid_queries.withColumn("bar", lit(-math.inf))
    home_matches = materialize(
        _best(index.search(unbounded_queries, k, at_home=True), k)
    )
    thresholds = home_matches.filter(col("rank") == k).selectExpr(
        "query_id AS id", "score AS bar"
    )
    bounded_queries = valid_queries.join(thresholds, "id", "left").fillna(
        {"bar": -math.inf}
    )
    matches = home_matches.drop("rank").unionByName(
        index.search(bounded_queries, k, at_home=False)
    )
    return _best(matches, k).select("query_id", "rank", "vec_id", "score")


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours (from a search with confidence 1) present in ``retrieved``."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(join_keys).join(
        retrieved.select(*join_keys, lit(1.0).alias("hit")), join_keys, "left"
    )
    return joined.selectExpr("coalesce(avg(coalesce(hit, 0D)), 1D)").first()[0]


@dataclass(frozen=True)
class _CellIndex:
    """Candidate vectors assigned to a ``cell`` (a leaf of the top-level tree), with the number of ``parts`` per cell."""

    members: DataFrame
    parts: LookupTable
    tree: KdTree
    projection: Projection

    @classmethod
    def build(
        cls,
        candidates: DataFrame,
        n_candidates: int,
        projection: Projection,
        tree_sample: int,
    ) -> _CellIndex:
        @arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            projected = projection.of_members(projection.vectors(vectors))
            return build_list_array(
                [projected.shape[1]] * len(projected), projected.ravel()
            )

        sample = (
            candidates.filter(seeded_uniform("id") * n_candidates < tree_sample)
            .select("id", project("vector"))
            .toArrow()
        )
        points = sample.sort_by("id")[1].combine_chunks().flatten().to_numpy()
        n_cells = min(
            1.25 * n_candidates / TILE_MEMBERS, len(sample) / _SAMPLES_PER_CELL
        )
        tree = KdTree.build(
            points.reshape(-1, projection.matrix.shape[1]),
            math.ceil(math.log2(max(n_cells, 1))),
        )

        @arrow_udf("bigint")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            return pa.array(
                tree.leaves(projection.of_members(projection.vectors(vectors)))
            )

        assigned = materialize(
            candidates.select("id", "vector", assign_cell("vector").alias("cell"))
        )
        part_counts = assigned.groupBy("cell").agg(
            ceil(count("*") / TILE_MEMBERS).alias("parts")
        )
        return cls(assigned, LookupTable.of(part_counts), tree, projection)

    def search(self, queries: DataFrame, k: int, at_home: bool) -> DataFrame:
        """Search each query's home cell if ``at_home``, otherwise all other cells within its search radius.

        The radius is derived from the query's score threshold in the ``bar`` column.
        """
        routed = materialize(
            queries.select("id", "vector", "bar", self._cells(at_home).alias("cells"))
        )
        probes = routed.withColumn("cell", explode("cells"))
        block_counts = probes.groupBy("cell").agg(
            ceil(count("*") / TILE_QUERIES).alias("blocks")
        )
        tile_grid = LookupTable.of(self.parts.join(block_counts, "cell"))
        projection = self.projection

        def search_tile(tile_queries: pa.Table, candidates: pa.Table) -> pa.Table:
            results = [
                pa.schema(
                    {
                        "query_id": pa.int64(),
                        "vec_id": pa.int64(),
                        "score": pa.float64(),
                    }
                ).empty_table()
            ]
            if tile_queries.num_rows and candidates.num_rows:
                candidates = candidates.sort_by("id")
                tile_index = TileIndex(
                    candidates["id"].to_numpy(),
                    projection.vectors(candidates["vector"]),
                    projection,
                )
                for batch in tile_queries.to_batches(_QUERY_BATCH_SIZE):
                    ids = batch["id"].to_numpy()
                    query_indices, *match_columns = tile_index.search(
                        ids,
                        projection.vectors(batch["vector"]),
                        batch["bar"].to_numpy(),
                        k,
                    )
                    results.append(
                        pa.table(
                            [ids[query_indices], *match_columns],
                            schema=results[0].schema,
                        )
                    )
            return pa.concat_tables(results)

        def group_by_tile(
            df: DataFrame, hash_axis: str, replicate_axis: str, *columns: str
        ):
            tiled = tile_grid.join(df, "cell").select(
                *columns,
                col("cell").alias("tile_cell"),
                pmod(xxhash64("id"), f"{hash_axis}s").alias(hash_axis),
                explode(sequence(lit(0), col(f"{replicate_axis}s") - 1)).alias(
                    replicate_axis
                ),
            )
            tile_keys = ["tile_cell", "part", "block"]
            return tiled.repartition(task_count(df.sparkSession), *tile_keys).groupBy(
                *tile_keys
            )

        grouped_queries = group_by_tile(probes, "block", "part", "id", "vector", "bar")
        return grouped_queries.cogroup(
            group_by_tile(self.members, "part", "block", "id", "vector")
        ).applyInArrow(search_tile, _FOUND)

    def _cells(self, at_home: bool) -> Column:
        tree, projection = self.tree, self.projection

        def route_batch(vectors: np.ndarray, thresholds: np.ndarray) -> pa.Array:
            projected = projection.of_queries(vectors)
            home_cells = tree.leaves(projected)
            if at_home:
                return build_list_array([1] * len(home_cells), home_cells)
            probe_mask = (
                tree.gaps(projected) <= projection.reach(vectors, thresholds)[:, None]
            )
            probe_mask[np.arange(len(home_cells)), home_cells] = False
            return build_list_array(
                probe_mask.sum(axis=1), np.nonzero(probe_mask)[1].copy()
            )

        @arrow_udf("array<bigint>")
        def route_queries(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
            row_slices = (
                slice(start, start + _QUERY_BATCH_SIZE)
                for start in range(0, len(vectors), _QUERY_BATCH_SIZE)
            )
            return pa.concat_arrays(
                [
                    route_batch(
                        projection.vectors(vectors[row_slice]),
                        thresholds[row_slice].to_numpy(),
                    )
                    for row_slice in row_slices
                ]
            )

        return route_queries("vector", "bar")


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return one valid ``(id, vector, length)`` row per id, where ``length`` is the L2 norm.

    A null element makes the norm null and NaN sorts above infinity, so the range filter drops both.
    """
    norm = expr(
        "sqrt(aggregate(vector, 0D, (total, value) -> total + double(value) * value))"
    )
    vectors = df.select(
        col(id_column).cast("bigint").alias("id"), col(vector_column).alias("vector")
    )
    valid_vectors = vectors.withColumn("length", norm).filter(
        "id IS NOT NULL AND length > 0 AND length < double('inf')"
    )
    return (
        valid_vectors.groupBy("id")
        .agg(F.min(struct("vector", "length")).alias("least"))
        .select("id", "least.*")
    )


def _best(matches: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)
