"""K-means with multiple restarts and values of k, all sharing the same passes over the data.

Spark ML fits one run at a time, so choosing k among 16 values with 10 restarts each would scan the
data thousands of times. Here each run first converges on its own weighted coreset, and then all
runs are refined together on the full dataset.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, least, lit, sequence

from newsloom.functions.matrices import (
    to_dense_matrix,
    centroid_scores,
    one_hot_matrix,
    squared_norms,
)
from newsloom.functions.vectors import constant_array, nearest_centroid
from newsloom.operators.cleaning import in_categories, get_top_categories
from newsloom.operators.passes import reduce_points
from newsloom.operators.points import compute_mean_vectors
from newsloom.operators.sampling import SEED, seeded_uniform
from newsloom.sources.folder import JobFolder

log = logging.getLogger(__name__)

N_CLUSTERS = 15
N_STARTS = 10
SEEDING_SAMPLE = 4096
SEEDING_PASSES = 3
MAX_PASSES = 300
# A run has converged once an iteration changes at most this fraction of the assignments and of the inertia.
SETTLED_SHARE = 0.005
_SAME_POINT = 1e-9
# Below this fraction of the squared norm, a squared distance from the matrix product suffers catastrophic cancellation.
_CANCELLATION = 1e-8


@dataclass(frozen=True)
class Centres:
    """Cluster centroids, one per row, and their inertia on the training data."""

    matrix: np.ndarray
    inertia: float | None = None

    TABLE = "centres"

    def __len__(self) -> int:
        return len(self.matrix)

    def assign(self, points: DataFrame) -> DataFrame:
        """Add ``cluster`` and ``distance`` to batch or streaming input. Return no rows if there are no centroids."""
        if len(self) == 0:
            unassigned = points.selectExpr(
                "*", "int(NULL) AS cluster", "double(NULL) AS distance"
            )
            return unassigned.filter("false")
        nearest = nearest_centroid("features", self.matrix)
        return points.withColumn("_nearest", nearest).select(
            *points.columns, "_nearest.*"
        )

    def save(self, folder: JobFolder) -> None:
        folder.write_matrix(self.TABLE, self.matrix)

    @classmethod
    def load(cls, folder: JobFolder) -> Centres:
        return cls(folder.read_matrix(cls.TABLE))


def compute_category_centroids(points: DataFrame) -> tuple[list[str], Centres]:
    """Return the top categories of ``points`` in code-point order, and the centroid of each."""
    categories = get_top_categories(points)
    means = compute_mean_vectors(
        points.filter(in_categories(categories)), "category"
    ).toArrow()
    return list(categories), Centres(
        to_dense_matrix(means.sort_by("category")["features"])
    )


def fit_kmeans(
    points: DataFrame, k: int = N_CLUSTERS, n_starts: int = N_STARTS, seed: int = SEED
) -> Centres:
    """Return the centroids with the lowest inertia across ``n_starts`` runs. ``points`` should be cached.

    No cluster is empty, and there are fewer than ``k`` only if there are fewer distinct points.
    """
    return fit_kmeans_range(points, [k], n_starts, seed)[k]


def fit_kmeans_range(
    points: DataFrame,
    k_values: Iterable[int],
    n_starts: int = N_STARTS,
    seed: int = SEED,
) -> dict[int, Centres]:
    """Fit k-means for several values of k, sharing the passes over the data. See ``fit_kmeans``."""
    k_values = list(k_values)
    initializations = init_centroids(points, k_values, n_starts, seed)
    refined = _refine_centroids(points, [centres for _, centres in initializations])
    best = {k: Centres(np.zeros((0, 0)), 0.0) for k in k_values}
    for (k, _), centres in zip(initializations, refined):
        if len(best[k]) == 0 or centres.inertia < best[k].inertia:
            best[k] = centres
    return {k: _fill_empty_clusters(points, centres, k) for k, centres in best.items()}


def init_centroids(
    points: DataFrame, k_values: Sequence[int], n_starts: int = 1, seed: int = SEED
) -> list[tuple[int, np.ndarray]]:
    """Return ``(k, centres)`` for each restart and k. Each restart clusters its own coreset in a separate task."""

    def cluster_coreset(coreset: pa.Table) -> pa.Table:
        coreset, start = coreset.sort_by("article_id"), coreset["start"][0].as_py()
        matrix = to_dense_matrix(coreset["features"])
        weights = 1 / coreset["chance"].to_numpy()
        centres = [
            fit_local_kmeans(
                matrix, weights, k, np.random.default_rng([seed, start, k])
            ).tolist()
            for k in k_values
        ]
        return pa.table(
            {"start": [start] * len(k_values), "k": k_values, "centres": centres}
        )

    sampled_starts = F.filter(
        sequence(lit(0), lit(n_starts - 1)),
        lambda start: seeded_uniform("article_id", start, seed=seed) < col("chance"),
    )
    weighted = _add_coreset_probabilities(
        points.select("article_id", "features"), max(k_values), seed
    )
    by_start = (
        weighted.withColumn("start", explode(sampled_starts))
        .repartitionById(n_starts, "start")
        .groupBy("start")
    )
    initial = by_start.applyInArrow(
        cluster_coreset, "start long, k long, centres array<array<double>>"
    )
    initial = initial.toArrow().sort_by([("k", "ascending"), ("start", "ascending")])
    return [
        (k.as_py(), to_dense_matrix(centres.values))
        for k, centres in zip(initial["k"], initial["centres"])
    ]


def fit_local_kmeans(
    matrix: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted k-means on in-memory points and return up to ``k`` centroids."""
    centres = _init_kmeans_plus_plus(matrix, weights, k, rng)
    labels = np.full(len(matrix), -1)
    for _ in range(MAX_PASSES):
        prev_labels = labels
        labels = centroid_scores(matrix, centres).argmin(axis=1)
        if np.mean(labels != prev_labels) <= SETTLED_SHARE / 2:
            break
        membership = one_hot_matrix(labels, len(centres)) * weights
        centres = _cluster_means(membership @ matrix, membership.sum(axis=1))
    return centres


def _add_coreset_probabilities(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Add ``chance``, each point's coreset sampling probability (Bachem, Lucic and Krause, 2017).

    Approximate centroids come from k-means|| over all points (Bahmani et al., 2012). The probability
    is higher for points far from these centroids and for points in small clusters, so a rare outlying
    group is represented in every coreset regardless of dataset size.
    """
    sampled = points.orderBy(seeded_uniform("article_id", seed=seed)).limit(1).toArrow()
    candidates = Centres(to_dense_matrix(sampled["features"]))
    for iteration in range(SEEDING_PASSES if len(candidates) else 0):
        priority = col("distance") ** 2 / -F.log(
            seeded_uniform("article_id", seed=seed + 1 + iteration)
        )
        sampled = (
            candidates.assign(points)
            .orderBy(priority.desc(), "article_id")
            .limit(k)
            .select("features")
            .toArrow()
        )
        candidates = Centres(
            np.vstack([candidates.matrix, to_dense_matrix(sampled["features"])])
        )

    assigned = candidates.assign(points)
    sizes = np.zeros(len(candidates))
    cost = 0.0
    totals = assigned.groupBy("cluster").agg(
        count("*"), expr("sum(distance * distance)")
    )
    for cluster, size, cluster_cost in sorted(totals.collect()):
        sizes[cluster], cost = size, cost + cluster_cost
    cluster_weights = 1 / np.maximum(sizes * np.count_nonzero(sizes), 1) + 1 / max(
        sizes.sum(), 1
    )
    # Round the cost so that summation order cannot change which points are sampled.
    importance = (
        constant_array(cluster_weights)[col("cluster")]
        + col("distance") ** 2 / (float(f"{cost:.6g}") or 1)
    ) / 3
    return assigned.select(
        *points.columns,
        least(importance * max(SEEDING_SAMPLE, 32 * k), lit(1.0)).alias("chance"),
    )


def _init_kmeans_plus_plus(
    matrix: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007), adding the highest-cost point to each step's samples."""
    sq_norms = squared_norms(matrix)
    centre_indices = [rng.choice(len(matrix), p=weights / weights.sum())]
    min_sq_dists = squared_norms(matrix - matrix[centre_indices[0]])
    while len(centre_indices) < k and (costs := min_sq_dists * weights).sum() > 0:
        candidates = [
            *rng.choice(len(matrix), 2 + int(np.log(k)), p=costs / costs.sum()),
            costs.argmax(),
        ]
        candidate_sq_dists = np.clip(
            centroid_scores(matrix, matrix[candidates]).T + sq_norms, 0, min_sq_dists
        )
        best = (candidate_sq_dists @ weights).argmin()
        centre_indices.append(candidates[best])
        min_sq_dists = candidate_sq_dists[best]
    return matrix[centre_indices]


def _cluster_means(sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return sums[sizes > 0] / sizes[sizes > 0, None]


def _refine_centroids(
    points: DataFrame, initial_centres: list[np.ndarray]
) -> list[Centres]:
    """Run Lloyd's algorithm on all points, for all runs at once, until each converges.

    Each iteration also assigns the points to the previous centroids. If the assignments agree, the
    previous centroids are returned, since they are verified to leave nearly every point closest to
    its own cluster's mean.
    """
    results: dict[int, Centres] = {}
    active_runs = dict(enumerate(initial_centres))
    for _ in range(MAX_PASSES):
        if not active_runs:
            break
        previous = [
            results[run].matrix if run in results else None for run in active_runs
        ]
        run_stats = _run_lloyd_iteration(points, list(active_runs.values()), previous)
        for run, (sums, sizes, (inertia, n_reassigned)) in zip(
            list(active_runs), run_stats
        ):
            centres = active_runs.pop(run)
            is_stable = n_reassigned <= SETTLED_SHARE * sizes.sum()
            if is_stable and results[run].inertia <= (1 + SETTLED_SHARE) * inertia:
                continue
            results[run] = Centres(centres[sizes > 0], float(inertia))
            means = _cluster_means(sums, sizes)
            if not np.allclose(means, results[run].matrix, rtol=1e-12, atol=1e-15):
                active_runs[run] = means
    if active_runs:
        log.warning(
            "%d k-means starts had not settled after %d passes.",
            len(active_runs),
            MAX_PASSES,
        )
    return [results[run] for run in range(len(initial_centres))]


def _run_lloyd_iteration(
    points: DataFrame, current: list[np.ndarray], previous: list[np.ndarray | None]
) -> list[list[np.ndarray]]:
    """Return ``[cluster sums, cluster sizes, (inertia, reassigned point count)]`` for each run."""

    def compute_partial_stats(matrix: np.ndarray) -> list[np.ndarray]:
        sq_norms, stats = squared_norms(matrix), []
        for centres, prev_centres in zip(current, previous):
            scores = centroid_scores(matrix, centres)
            labels = scores.argmin(axis=1)
            prev_labels = (
                -1
                if prev_centres is None
                else centroid_scores(matrix, prev_centres).argmin(axis=1)
            )
            sq_dists = sq_norms + scores[np.arange(len(matrix)), labels]
            imprecise_idx = np.flatnonzero(sq_dists < _CANCELLATION * sq_norms)
            sq_dists[imprecise_idx] = squared_norms(
                matrix[imprecise_idx] - centres[labels[imprecise_idx]]
            )
            membership = one_hot_matrix(labels, len(centres))
            convergence_stats = np.array(
                [sq_dists.sum(), np.count_nonzero(labels != prev_labels)]
            )
            stats += [membership @ matrix, membership.sum(axis=1), convergence_stats]
        return stats

    totals = reduce_points(points, compute_partial_stats)
    return [totals[i : i + 3] for i in range(0, len(totals), 3)]


def _fill_empty_clusters(points: DataFrame, centres: Centres, k: int) -> Centres:
    """Reinitialize empty clusters with the points farthest from their nearest centroid."""
    for _ in range(k - len(centres)):
        farthest = (
            centres.assign(points).orderBy(desc("distance"), "article_id").first()
        )
        if farthest is None or farthest.distance <= _SAME_POINT:
            break
        (centres,) = _refine_centroids(
            points, [np.vstack([centres.matrix, farthest.features])]
        )
    return centres
