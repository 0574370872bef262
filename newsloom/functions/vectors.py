"""Column expressions for dense vectors (arrays) and sparse vectors (structs of size, indices, values)."""

from __future__ import annotations

import json
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr, from_json, lit
from pyspark.sql.types import StructType

from newsloom.functions.matrices import to_dense_matrix

DIMENSIONS = 100


def is_complete(vector_col: str, dimensions: int = DIMENSIONS) -> Column:
    """Check that the vector has exactly ``dimensions`` values, all finite. Never returns null."""
    # array_contains returns null if there is a null element and no match, so such vectors are rejected too.
    return expr(f"""(size({vector_col}) = {dimensions}
            AND NOT array_contains({vector_col}, float('NaN'))
            AND array_max({vector_col}) < float('Infinity')
            AND array_min({vector_col}) > float('-Infinity')) IS TRUE""")


def fingerprint(vector_col: str) -> Column:
    """Return a 128-bit hash of the vector, used as a grouping or join key for duplicate vectors."""
    return expr(
        f"concat_ws('-', hex(xxhash64(1, {vector_col})), hex(xxhash64(2, {vector_col})))"
    )


def constant_array(values: Iterable, element_type: str = "double") -> Column:
    """Build an array literal from a single JSON string instead of one literal per element."""
    elements = values.tolist() if isinstance(values, np.ndarray) else list(values)
    return from_json(lit(json.dumps(elements)), f"array<{element_type}>")


def sparse_vector(entries_col: str, size: int | str) -> Column:
    """Build a sparse vector from a column of ``(key, value)`` entries sorted by key."""
    return expr(
        f"struct({size} AS size, {entries_col}.key AS indices, {entries_col}.value AS `values`)"
    )


def to_ml_vector(sparse_col: str) -> Column:
    """Convert a sparse vector to a Spark ML ``VectorUDT`` via JSON, since SQL cannot construct one directly."""
    vector_json = expr(
        f"to_json(named_struct('vector', struct(0 AS type, {sparse_col}.*)))"
    )
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def nearest_centroid(vector_col: str, centroids: np.ndarray) -> Column:
    """Return a struct of the nearest centroid's index and distance. Ties go to the lowest index."""

    @arrow_udf("cluster int, distance double")
    def assign(vectors: pa.Array) -> pa.Array:
        points = to_dense_matrix(vectors)
        squared_distances = np.empty((len(centroids), len(points)))
        diffs = np.empty_like(points)
        for i, centroid in enumerate(centroids):
            np.subtract(points, centroid, out=diffs)
            squared_distances[i] = np.einsum("ij,ij->i", diffs, diffs)
        fields = [
            squared_distances.argmin(axis=0).astype(np.int32),
            np.sqrt(squared_distances.min(axis=0)),
        ]
        return pa.StructArray.from_arrays(fields, ["cluster", "distance"])

    return assign(vector_col)
