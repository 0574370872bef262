"""Inner product search within one tile, using Gaussian projections (Sun, Wang, Qin, Zhang and Lin, 2014).

An extra coordinate gives all vectors the same norm, which reduces maximum inner product search to
nearest neighbour search. A Gaussian projection to m dimensions multiplies a squared distance by a
chi-square variable with m degrees of freedom. A vector closer than the current k-th best is therefore
unlikely to lie beyond a certain projected distance, so the search terminates at that radius.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from newsloom.functions.matrices import squared_norms
from newsloom.llm.batches import lengths_to_offsets
from newsloom.llm.kd_tree import KdTree

LEAF_SIZE = 64
_ROUNDING_TOLERANCE = 1e-12
_PAIR_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Projection:
    """A random ``matrix``, the maximum indexed norm (``longest``), and the chi-square ``quantile`` for early stopping."""

    matrix: np.ndarray
    longest: float
    quantile: float

    @classmethod
    def draw(
        cls,
        input_dim: int,
        max_norm: float,
        projected_dim: int,
        confidence: float,
        seed: int,
    ) -> Projection:
        matrix = np.random.default_rng(seed).standard_normal(
            (input_dim + 1, projected_dim)
        )
        return cls(matrix, max_norm, chi_square_quantile(confidence, projected_dim))

    def vectors(self, lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert Arrow lists to a matrix of doubles, with one zero-padded row per list."""
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        has_value = (
            np.arange(len(self.matrix) - 1) < lists.value_lengths().to_numpy()[:, None]
        )
        vectors = np.zeros(has_value.shape)
        vectors[has_value] = lists.flatten().to_numpy()
        return vectors

    def of_members(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        return (
            np.column_stack([scaled, np.sqrt(np.maximum(1 - squared_norms(scaled), 0))])
            @ self.matrix
        )

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        return vectors / np.sqrt(squared_norms(vectors))[:, None] @ self.matrix[:-1]

    def reach(self, queries: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return the squared projected radius beyond which a score of at least ``min_scores`` is unlikely."""
        squared_distances = 2 - 2 * min_scores / (
            np.sqrt(squared_norms(queries)) * self.longest
        )
        return self.quantile * (np.maximum(squared_distances, 0) + _ROUNDING_TOLERANCE)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile (inverse CDF) at ``probability``. The degrees of freedom must be even."""
    if dof < 2 or dof % 2 or not 0 < probability <= 1:
        raise ValueError(
            "The dimensions must be even, and the confidence must lie in (0, 1]."
        )
    if probability == 1:
        return math.inf
    low, high = 0.0, 4.0 * dof + 200
    for _ in range(60):
        half_mid = (low + high) / 4
        tail_prob = sum(
            math.exp(n * math.log(half_mid) - half_mid - math.lgamma(n + 1))
            for n in range(dof // 2)
        )
        low, high = (
            (2 * half_mid, high) if tail_prob > 1 - probability else (low, 2 * half_mid)
        )
    return high


class TileIndex:
    """A kd-tree index over the projections of a bounded number of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: Projection):
        projected = projection.of_members(vectors)
        self._tree = KdTree.build(
            projected, depth=max(0, math.ceil(math.log2(len(ids) / LEAF_SIZE)))
        )
        leaves = self._tree.leaves(projected)
        leaf_order = np.argsort(leaves, kind="stable")
        self._ids = ids[leaf_order]
        self._vectors = vectors[leaf_order]
        self._projection = projection
        self._leaf_starts = lengths_to_offsets(
            np.bincount(leaves, minlength=self._tree.n_leaves)
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(query index, id, score)`` for up to ``k`` best matches per query that meet its minimum score.

        Each query visits leaves in order of projected distance, doubling the number at every step.
        It scores their vectors, raises its minimum score to its k-th best, and stops at the first leaf
        outside the search radius. Self-matches are excluded.
        """
        leaf_distances = self._tree.gaps(self._projection.of_queries(queries))
        leaf_ranks = leaf_distances.argsort(axis=1, kind="stable").argsort(axis=1)
        tolerance = (
            _ROUNDING_TOLERANCE
            * np.sqrt(squared_norms(queries))
            * self._projection.longest
        )
        query_idx, vector_idx, scores = (
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
            np.zeros(0),
        )
        min_scores = min_scores.copy()
        for step in range(self._tree.depth + 1):
            leaf_mask = (
                (leaf_ranks >= 2**step // 2)
                & (leaf_ranks < 2**step)
                & (
                    leaf_distances
                    <= self._projection.reach(queries, min_scores)[:, None]
                )
            )
            if not leaf_mask.any():
                break
            new_matches = self._verify(
                query_ids, queries, leaf_mask, min_scores - tolerance
            )
            query_idx, vector_idx, scores = map(
                np.concatenate, zip((query_idx, vector_idx, scores), new_matches)
            )
            order = np.lexsort((self._ids[vector_idx], -scores, query_idx))
            ranks = np.arange(len(query_idx)) - np.searchsorted(
                query_idx[order], query_idx[order]
            )
            kth_best = order[ranks == k - 1]
            min_scores[query_idx[kth_best]] = np.maximum(
                min_scores[query_idx[kth_best]], scores[kth_best]
            )
            query_idx, vector_idx, scores = (
                column[order[ranks < k]] for column in (query_idx, vector_idx, scores)
            )
        return query_idx, self._ids[vector_idx], scores

    def _verify(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        leaf_mask: np.ndarray,
        min_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pairs in the selected leaves that meet ``min_scores``, rescored per pair so ties are exact."""
        pairs = []
        for leaf in np.flatnonzero(leaf_mask.any(axis=0)):
            active_idx, (start, stop) = (
                np.flatnonzero(leaf_mask[:, leaf]),
                self._leaf_starts[leaf : leaf + 2],
            )
            rows, columns = np.nonzero(
                queries[active_idx] @ self._vectors[start:stop].T
                >= min_scores[active_idx, None]
            )
            pairs.append((active_idx[rows], start + columns))
        query_idx, vector_idx = map(np.concatenate, zip(*pairs))
        not_self = query_ids[query_idx] != self._ids[vector_idx]
        query_idx = query_idx[not_self]
        vector_idx = vector_idx[not_self]
        scores = np.empty(not_self.sum())
        for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            scores[batch] = (
                queries[query_idx[batch]] * self._vectors[vector_idx[batch]]
            ).sum(axis=1)
        return query_idx, vector_idx, scores
