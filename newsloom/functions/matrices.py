"""Conversions between Arrow columns and NumPy matrices, and distance kernels that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bound on the rounding error of a squared distance, relative to the two squared norms.
_ROUNDING = 1e-13
# Squared norms between this value and its reciprocal are safe in float32.
_SINGLE_RANGE = 1e30
# Number of values computed or gathered per chunk, sized to fit in the CPU cache.
_DISTANCE_VALUES = 400_000
_GATHERED_VALUES = 50_000
# Below this density, sparse multiplication is faster than a dense matrix product.
_SPARSE_SHARE = 0.04


@dataclass(frozen=True)
class SparseRows:
    """A CSR-like batch of sparse vectors: entry counts per row, plus column indices and values in row order."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, vectors: pa.StructArray) -> SparseRows:
        indices = vectors.field("indices")
        values = vectors.field("values")
        return cls(
            *map(
                np.asarray,
                (indices.value_lengths(), indices.flatten(), values.flatten()),
            )
        )

    @classmethod
    def of_matrix(
        cls, matrix: np.ndarray, column_mask: np.ndarray | None = None
    ) -> SparseRows:
        """Build from the non-zero entries of a dense matrix, optionally restricted to ``column_mask``."""
        entry_mask = matrix != 0 if column_mask is None else (matrix != 0) & column_mask
        rows, columns = np.divmod(np.flatnonzero(entry_mask), matrix.shape[1])
        return cls(
            np.bincount(rows, minlength=len(matrix)), columns, matrix[rows, columns]
        )

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def transposed(self, n_columns: int) -> SparseRows:
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(n_columns)), kind="stable"
        )
        lengths = np.bincount(self.columns, minlength=n_columns)
        return SparseRows(lengths, self.rows()[order], self.values[order])

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Return the matrix product with ``dense``, computed in the dtype of ``dense``."""
        product = np.zeros((len(self.lengths), dense.shape[1]), dense.dtype)
        dense = np.ascontiguousarray(dense)
        offsets = np.cumsum(self.lengths) - self.lengths
        values = self.values.astype(dense.dtype)
        # Group rows of equal length into rectangular blocks that NumPy can multiply in one call.
        for length in np.unique(self.lengths[self.lengths > 0]):
            row_indices = np.flatnonzero(self.lengths == length)
            for chunk in _runs(len(row_indices), length * dense.shape[1]):
                entry_indices = offsets[row_indices[chunk], None] + np.arange(length)
                gathered = dense.take(self.columns.take(entry_indices), axis=0)
                product[row_indices[chunk]] = (
                    values.take(entry_indices)[:, None, :] @ gathered
                )[:, 0]
        return product


def to_dense_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert dense or sparse vectors to rows of a float64 matrix. All vectors must have the same size."""
    if len(vectors) == 0:
        return np.zeros((0, 0))
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if not pa.types.is_struct(vectors.type):
        return np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)
    sparse = SparseRows.of(vectors)
    matrix = np.zeros((len(vectors), vectors.field("size")[0].as_py()))
    matrix[sparse.rows(), sparse.columns] = sparse.values
    return matrix


def to_arrow_lists(matrix: np.ndarray, mask: np.ndarray | None = None) -> pa.ListArray:
    """Convert each matrix row to an Arrow list, optionally keeping only the entries selected by ``mask``."""
    if mask is None:
        lengths = np.full(len(matrix), matrix.shape[1])
        values = matrix.ravel()
    else:
        lengths, values = mask.sum(axis=1), matrix[mask]
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def centroid_scores(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return a score per point and centroid that ranks the centroids by their distance from the point."""
    scores = points @ (-2 * centres.T)
    scores += squared_norms(centres)
    return scores


def one_hot_matrix(labels: np.ndarray, n_labels: int) -> np.ndarray:
    """One-hot encode ``labels`` as a matrix with one row per label and one column per point."""
    return (labels == np.arange(n_labels)[:, None]).astype(np.float64)


def iter_distance_lower_bounds(
    queries: np.ndarray, members: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(first query index, squared distances to all members)`` for each chunk of queries.

    The values are computed with a matrix product and are lower bounds, at most ``rounding_error_bound``
    below the true squared distances. The yielded buffer is reused for the next chunk.
    """

    def squared_norm_lower_bounds(matrix: np.ndarray) -> np.ndarray:
        return squared_norms(matrix) * (1 - _ROUNDING)

    left = np.column_stack(
        [queries, squared_norm_lower_bounds(queries), np.ones(len(queries))]
    )
    right = np.column_stack(
        [-2 * members, np.ones(len(members)), squared_norm_lower_bounds(members)]
    )
    return _iter_inner_products(left, right, max(32, _DISTANCE_VALUES // len(members)))


def iter_candidate_masks(
    queries: np.ndarray, members: np.ndarray, radii: np.ndarray | float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(query indices, member mask)`` marking every pair within the query's radius.

    Uses float32 for speed, with a rounding tolerance that can admit a few false positives.
    Queries whose radius does not reach the members' bounding sphere are pruned.
    """
    # Mean-centring tightens the bounds, but would make sparse queries dense.
    if not _is_sparse(queries):
        centroid = members.mean(axis=0)
        queries = queries - centroid
        members = members - centroid
    max_query_norm = (np.sqrt(squared_norms(members).max()) + radii) * (
        1 + float32_tolerance(members)
    )
    query_indices = np.flatnonzero(np.sqrt(squared_norms(queries)) <= max_query_norm)
    left = augment_queries(queries, radii)[query_indices]
    right = augment_members(members)
    for start, margins in _iter_inner_products(
        left, right, max(128, _DISTANCE_VALUES // len(members))
    ):
        outside_radius = margins > 0
        if not outside_radius.all():
            yield query_indices[start : start + len(margins)], ~outside_radius


def augment_queries(queries: np.ndarray, radii: np.ndarray | float) -> np.ndarray:
    """Return float32 rows whose inner product with ``augment_members`` rows is positive only outside the radius."""
    with np.errstate(over="ignore"):
        bias = float32_norm_lower_bounds(queries) - np.square(radii) * (
            1 + float32_tolerance(queries)
        )
        return np.hstack(
            [queries, bias[:, None], np.ones((len(queries), 1))], dtype=np.float32
        )


def augment_members(members: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.hstack(
            [
                -2 * members,
                np.ones((len(members), 1)),
                float32_norm_lower_bounds(members)[:, None],
            ],
            dtype=np.float32,
        )


def rounding_error_bound(
    squared_norm: np.ndarray, lower_bound: np.ndarray | float
) -> np.ndarray:
    """Return how much the true squared distance can exceed ``lower_bound`` for a point with this squared norm."""
    return 8 * _ROUNDING * (squared_norm + np.abs(lower_bound))


def exact_distances(
    queries: np.ndarray, members: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute Euclidean distances for the given index pairs by direct subtraction, so that ties are exact."""
    distances = np.empty(len(rows))
    for chunk in _runs(len(rows), queries.shape[1]):
        distances[chunk] = squared_norms(queries[rows[chunk]] - members[columns[chunk]])
    return np.sqrt(distances)


def _iter_inner_products(
    left: np.ndarray, right: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(first row index, inner products with all rows of right)`` for each chunk of ``left``.

    If ``left`` is sparse, only frequently used columns go through the dense matrix product; the rest
    are accumulated entry by entry.
    """
    dense_columns = slice(None)
    sparse_column_mask = None
    postings = None
    if _is_sparse(left):
        sparse_right = SparseRows.of_matrix(right)
        sparse_column_mask = np.bincount(
            sparse_right.columns, minlength=right.shape[1]
        ) < _SPARSE_SHARE * len(right)
        dense_columns = np.flatnonzero(~sparse_column_mask)
        postings = sparse_right.transposed(right.shape[1])
    dense_right = np.ascontiguousarray(right[:, dense_columns].T)
    buffer = np.empty((min(chunk_size, len(left)), len(right)), right.dtype)
    for start in range(0, len(left), chunk_size):
        chunk = left[start : start + chunk_size]
        with np.errstate(over="ignore", invalid="ignore"):
            product = np.matmul(
                chunk[:, dense_columns], dense_right, out=buffer[: len(chunk)]
            )
            if postings is not None:
                _add_sparse_product(
                    product, SparseRows.of_matrix(chunk, sparse_column_mask), postings
                )
        yield start, product


def _add_sparse_product(total: np.ndarray, left: SparseRows, right: SparseRows) -> None:
    counts = right.lengths[left.columns]
    entry_indices = np.arange(counts.sum()) + (
        np.cumsum(right.lengths)[left.columns] - np.cumsum(counts)
    ).repeat(counts)
    flat_indices = (left.rows() * total.shape[1]).repeat(counts) + right.columns.take(
        entry_indices
    )
    np.add.at(
        total.reshape(-1),
        flat_indices,
        left.values.repeat(counts) * right.values.take(entry_indices),
    )


def _is_sparse(matrix: np.ndarray) -> bool:
    """Estimate sparsity from a sample of rows, since it only affects how a product is computed."""
    sample = matrix[:: 1 + len(matrix) // 64]
    return np.count_nonzero(sample) < _SPARSE_SHARE * sample.size


def float32_tolerance(matrix: np.ndarray) -> float:
    return (matrix.shape[1] + 8) * float(np.finfo(np.float32).eps)


def float32_norm_lower_bounds(matrix: np.ndarray) -> np.ndarray:
    """Return squared norms minus the float32 rounding tolerance, or NaN where they are too large for float32."""
    sq_norms = squared_norms(matrix)
    return np.where(
        sq_norms < _SINGLE_RANGE,
        sq_norms * (1 - float32_tolerance(matrix)) - 1 / _SINGLE_RANGE,
        np.nan,
    )


def _runs(n_rows: int, values_per_row: int) -> Iterator[slice]:
    chunk_size = max(1, _GATHERED_VALUES // values_per_row)
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))
