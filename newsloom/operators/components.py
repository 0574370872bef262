"""Connected components of an edge list ``(a, b)``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, min_by, when

from newsloom.operators.partitioning import salted_join
from newsloom.operators.sampling import draw
from newsloom.session import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for every vertex, labelling each component with one of its vertex IDs.

    Until the graph fits in a single task, each vertex is contracted into the neighbour with the
    lowest random priority (Boegeholz, Brand and Todor, 2020). Each iteration removes a steady fraction
    of the vertices regardless of topology, so long chains and large stars both need few iterations.
    """
    mappings = []
    edges = materialize(edges)
    while edges.count() > EDGES_PER_TASK:
        mappings.append(materialize(_find_min_neighbours(edges, seed=len(mappings))))
        contracted = _relabel_vertices(
            _relabel_vertices(edges, "a", "b", mappings[-1]), "b", "a", mappings[-1]
        )
        remaining = contracted.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(remaining.distinct())
    components = edges.repartition(1).mapInArrow(
        _label_small_graph, "id bigint, component bigint"
    )
    for mapping in reversed(mappings):
        components = materialize(
            _relabel_vertices(mapping, "component", "id", components)
        )
    return components


def link(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of ``a[i]`` and ``b[i]`` in place, so ``roots`` maps each index to its set's minimum."""
    while len(a):
        a, b = roots[a], roots[b]
        is_disjoint = a != b
        a, b = a[is_disjoint], b[is_disjoint]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, roots[roots]):
            roots[:] = roots[roots]


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = when(
        draw("a", seed=seed) < draw("b", seed=seed), col("a")
    ).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("id"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("id").agg(
        min_by("offer", draw("offer", seed=seed)).alias("component")
    )


def _relabel_vertices(
    df: DataFrame, vertex_col: str, salt_col: str, components: DataFrame
) -> DataFrame:
    """Replace each vertex in ``vertex_col`` with its component, leaving unmatched vertices unchanged."""
    joined = salted_join(
        df, components.toDF(vertex_col, "_new"), vertex_col, salt_col, "left"
    )
    return joined.withColumn(vertex_col, coalesce("_new", vertex_col)).select(
        df.columns
    )


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if endpoints:
        ids, indices = np.unique(np.concatenate(endpoints).ravel(), return_inverse=True)
        roots = np.arange(len(ids))
        link(roots, indices[0::2], indices[1::2])
        yield pa.record_batch({"id": ids, "component": ids[roots]})
