"""A tree of cells for exact neighbour searches, as deep as the data requires and kept in tables.

Each level divides every cell around a few centres. A child knows how close its points come to the
wall with each sibling. Distances do not grow when projected on the line between two centres, so a
query is at least as far from all of a child's points as its own distance to the wall plus that
clearance, and children beyond its radius are skipped. All groups of a table are divided in the same
jobs, and no process ever holds more than one cell's centres.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    get,
    least,
    lit,
    shiftright,
    xxhash64,
)

from newsloom.functions.matrices import to_arrow_lists, to_dense_matrix, squared_norms
from newsloom.operators.kmeans import fit_local_kmeans
from newsloom.operators.partitioning import join_lookup
from newsloom.operators.sampling import SEED, seeded_uniform
from newsloom.operators.tiles import compare_in_cells
from newsloom.session import IterationCheckpoint, materialize

FAN_OUT = 32
_SAMPLED_PER_CHILD = 128
# Few enough values to stay in the processor's cache while they meet every centre.
_RUN_VALUES = 30_000
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CellTree:
    """Per level a table of centres, and the ``members`` with their leaf as ``cell`` and ``from_centre``."""

    levels: list[DataFrame]
    members: DataFrame

    @classmethod
    def fit(cls, members: DataFrame, cell_points: int) -> CellTree:
        """Divide stored ``(id, cell, features)`` rows into leaves of about ``cell_points``.

        Each value of the bigint ``cell`` is the root of a tree of its own. Only the deepest level
        keeps a copy of the members.
        """
        columns = members.columns
        levels = []
        placement = IterationCheckpoint()
        largest = members.groupBy("cell").count().agg(F.max("count")).first()[0] or 0
        members = members.withColumn("from_centre", lit(None).cast("double"))
        while cell_points * FAN_OUT ** len(levels) < largest:
            rows = members.select(columns)
            centres = materialize(
                _fit_cell_centroids(rows, cell_points, seed=SEED + len(levels))
            )
            schema = f"{rows.schema.toDDL()}, child bigint, from_centre double, clearances array<double>"
            placed = placement.replace(
                compare_in_cells(rows, centres, _assign_members, schema)
            )
            closest = array(
                *(F.min(get("clearances", sibling)) for sibling in range(FAN_OUT))
            )
            children = placed.dropna(subset="clearances").groupBy(
                "cell", col("child").alias("id")
            )
            levels.append(
                materialize(
                    centres.join(
                        children.agg(closest.alias("clearances")), ["cell", "id"]
                    )
                )
            )
            members = _descend_to_child_cells(placed).drop("clearances")
        return cls(levels, members)

    def visits(self, queries: DataFrame) -> DataFrame:
        """Repeat each query for every leaf that may hold a member within its ``radius``.

        Queries come with their root as ``cell``. ``visit`` is 0 in a query's home leaf, the only one
        that a null radius reaches, and 1 elsewhere.
        """
        visits = queries.withColumn("visit", lit(0))
        for level in self.levels:
            schema = f"{visits.schema.toDDL()}, child bigint"
            visits = _descend_to_child_cells(
                materialize(compare_in_cells(visits, level, _route_queries, schema))
            )
        return visits


def _descend_to_child_cells(rows: DataFrame) -> DataFrame:
    """Name each row's cell after its child. Siblings get consecutive numbers, which go to different tasks."""
    return rows.withColumn("cell", shiftright(xxhash64("cell"), 1) + col("child")).drop(
        "child"
    )


def _fit_cell_centroids(members: DataFrame, cell_points: int, seed: int) -> DataFrame:
    """``(cell, id, features)``: each cell's centres, found on a sample of it. They affect only the speed."""

    def cluster(sample: pa.Table) -> pa.Table:
        matrix = to_dense_matrix(sample.sort_by("id")["features"])
        k = sample["k"][0].as_py()
        centres = fit_local_kmeans(
            matrix, np.ones(len(matrix)), k, np.random.default_rng(seed)
        )
        cell = pa.repeat(sample["cell"][0], len(centres))
        return pa.table(
            {
                "cell": cell,
                "id": np.arange(len(centres)),
                "features": to_arrow_lists(centres),
            }
        )

    k = least(ceil(count("*") / cell_points), lit(FAN_OUT))
    cells = members.groupBy("cell").agg(
        count("*").alias("size"), F.min("id").alias("lowest"), k.alias("k")
    )
    is_drawn = (
        seeded_uniform("id", seed=seed) * col("size") < col("k") * _SAMPLED_PER_CHILD
    )
    sample = join_lookup(members, cells, "cell", "id").filter(
        is_drawn | expr("id = lowest")
    )
    return sample.groupBy("cell").applyInArrow(
        cluster, "cell bigint, id bigint, features array<double>"
    )


def _assign_members(members: pa.Table, centres: pa.Table) -> pa.Table:
    """Give each member its nearest child. One member of each child reports this tile's clearances."""
    squared = _squared_distances(
        to_dense_matrix(members["features"]),
        to_dense_matrix(centres.sort_by("id")["features"]),
    )
    children = squared.argmin(axis=1)
    to_walls = _distances_to_boundaries(squared)
    clearances = [None] * len(children)
    for child, first in zip(*np.unique(children, return_index=True)):
        clearances[first] = to_walls[children == child].min(axis=0)
    added = {
        "child": children,
        "from_centre": np.sqrt(squared.min(axis=1)),
        "clearances": clearances,
    }
    return pa.table(dict(zip(members.column_names, members.columns)) | added)


def _route_queries(queries: pa.Table, centres: pa.Table) -> pa.Table:
    centres = centres.sort_by("id")
    children = centres["id"].to_numpy()
    matrix = to_dense_matrix(centres["features"])
    squared = _squared_distances(to_dense_matrix(queries["features"]), matrix)
    homes = squared.argmin(axis=1)
    is_away = queries["visit"].to_numpy()[:, None] > 0
    clearances = to_dense_matrix(centres["clearances"])[:, children].T
    gaps = np.sqrt(_squared_distances(matrix, matrix)) + _TOLERANCE

    reachable = (
        _distances_to_boundaries(squared) + clearances[homes]
        <= queries["radius"].to_numpy()[:, None] * gaps[homes]
    )
    offsets = np.arange(len(children)) - homes[:, None]
    rows, columns = np.nonzero(reachable | (offsets == 0))
    added = {
        "visit": (is_away | (offsets != 0))[rows, columns],
        "child": children[columns],
    }
    return pa.table(dict(zip(queries.column_names, queries.take(rows).columns)) | added)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Computed from differences, so that a point has the same home in whichever tile it is measured."""
    runs = np.array_split(points, 1 + points.size // _RUN_VALUES)
    return np.vstack(
        [
            np.column_stack([squared_norms(run - centre) for centre in centres])
            for run in runs
        ]
    )


def _distances_to_boundaries(squared: np.ndarray) -> np.ndarray:
    """Per point and child, how far the point lies from the wall between its home and that child.

    The distances are multiplied by the gap between the two centres, and err on the low side.
    """
    return (squared - squared.min(axis=1, keepdims=True)) / 2 - _TOLERANCE * (
        1 + squared
    )
