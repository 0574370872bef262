"""Deterministic samples, splits and folds of exact size, without sorting or shuffling the rows.

Each row gets a seeded hash of its unique integer key; distinct keys get distinct hashes. Sampling
``n`` rows keeps the hashes up to the ``n``-th smallest, which is found in a few histogram passes.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, shiftrightunsigned, xxhash64

SEED = 42
HELD_OUT_ONE_IN = 5
HISTOGRAM_BITS = 10


def draw(*keys: Column | str, seed: int = SEED) -> Column:
    """Return a pseudorandom 64-bit hash that depends only on the keys and the seed."""
    return xxhash64(lit(seed), *keys)


def seeded_uniform(*keys: Column | str, seed: int = SEED) -> Column:
    """Return a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(draw(*keys, seed=seed), 11) / float(2**53)


def in_sample(df: DataFrame, key: str, n: int, seed: int = SEED) -> Column:
    """Return a predicate matching exactly ``n`` uniformly sampled rows, or all rows if there are fewer."""
    cutoffs = _find_rank_cutoffs(
        df, key, lit(0), seed, lambda sizes: {0: [min(n, sizes[0])]}
    )
    return _is_within_cutoff(key, seed, cutoffs.get(0, [None])[0])


def sample(df: DataFrame, key: str, n: int | None, seed: int = SEED) -> DataFrame:
    """Return exactly ``n`` uniformly sampled rows, or all rows if there are fewer or ``n`` is None."""
    return df if n is None else df.where(in_sample(df, key, n, seed))


def add_test_split(
    df: DataFrame, key: str, stratify_by: str | None = None, seed: int = SEED
) -> DataFrame:
    """Add an ``is_test`` column that is true for 20% of the rows, rounded up.

    If ``stratify_by`` names a low-cardinality label column, each class is sampled proportionally.
    """
    strata = lit(0) if stratify_by is None else col(stratify_by)
    is_test = lit(False)
    for stratum, (cutoff,) in _find_rank_cutoffs(
        df, key, strata, seed, _allocate_test_quotas
    ).items():
        is_test |= (strata == stratum) & _is_within_cutoff(key, seed, cutoff)
    return df.withColumn("is_test", is_test)


def assign_folds(df: DataFrame, key: str, n_folds: int, seed: int = SEED) -> DataFrame:
    """Add a 1-based ``fold`` column. Fold sizes differ by at most one row, and larger folds come first."""

    def compute_fold_boundaries(sizes: dict) -> dict:
        fold_size, remainder = divmod(sizes[0], n_folds)
        return {
            0: [fold_size * fold + min(fold, remainder) for fold in range(1, n_folds)]
        }

    fold = lit(n_folds)
    for cutoff in _find_rank_cutoffs(
        df, key, lit(0), seed, compute_fold_boundaries
    ).get(0, []):
        fold -= _is_within_cutoff(key, seed, cutoff).cast("int")
    return df.withColumn("fold", fold)


def _allocate_test_quotas(sizes: dict) -> dict:
    """Allocate the test rows across strata using the largest remainder method."""
    total = sum(sizes.values())
    n_test = -(-total // HELD_OUT_ONE_IN)
    quotas = {stratum: size * n_test // total for stratum, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda stratum: (-(sizes[stratum] * n_test % total), stratum)
    )
    for stratum in by_remainder[: n_test - sum(quotas.values())]:
        quotas[stratum] += 1
    return {stratum: [quota] for stratum, quota in quotas.items()}


def _is_within_cutoff(key: str, seed: int, cutoff: int | None) -> Column:
    return lit(False) if cutoff is None else draw(key, seed=seed) <= cutoff


@dataclass
class _RankSearch:
    """Search state for the ``rank``-th smallest of the ``size`` hashes between ``low`` and ``high``."""

    stratum: Hashable
    rank: int
    size: int
    low: int = -(2**63)
    high: int = 2**63 - 1

    @property
    def is_open(self) -> bool:
        return 0 < self.rank < self.size and self.low < self.high

    def narrow(self, histogram: pd.DataFrame, shift: int) -> None:
        in_range = histogram.bucket.between(self.low >> shift, self.high >> shift)
        buckets = histogram[in_range & (histogram.stratum == self.stratum)].sort_values(
            "bucket"
        )
        counts = buckets["count"].to_numpy()
        index = np.searchsorted(counts.cumsum(), self.rank)
        self.rank -= int(counts[:index].sum())
        self.size = int(counts[index])
        self.low = int(buckets.bucket.iloc[index]) << shift
        self.high = self.low + (1 << shift) - 1


def _find_rank_cutoffs(
    df: DataFrame,
    key: str,
    strata: Column,
    seed: int,
    choose_ranks: Callable[[dict], dict],
) -> dict[Hashable, list[int | None]]:
    """For each stratum and chosen rank, return a cutoff with exactly that many hashes at or below it.

    ``choose_ranks`` maps the stratum sizes to a list of ranks per stratum. Rank 0 yields None.
    """
    hashes = df.select(strata.alias("stratum"), draw(key, seed=seed).alias("draw"))

    def compute_histogram(subset: DataFrame, shift: int) -> pd.DataFrame:
        buckets = subset.groupBy("stratum", shiftright("draw", shift).alias("bucket"))
        return buckets.count().toArrow().to_pandas()

    shift = 64 - HISTOGRAM_BITS
    histogram = compute_histogram(hashes, shift)
    if histogram.empty:
        return {}
    sizes = histogram.groupby("stratum")["count"].sum().to_dict()
    searches = {
        stratum: [_RankSearch(stratum, rank, sizes[stratum]) for rank in ranks]
        for stratum, ranks in choose_ranks(sizes).items()
    }
    pending = [
        search for group in searches.values() for search in group if search.is_open
    ]
    while pending:
        for search in pending:
            search.narrow(histogram, shift)
        pending = [search for search in pending if search.is_open]
        if pending:
            is_final_pass = max(search.size for search in pending) <= 2**HISTOGRAM_BITS
            shift = 0 if is_final_pass else max(0, shift - HISTOGRAM_BITS)
            range_filters = (
                (col("stratum") == search.stratum)
                & col("draw").between(search.low, search.high)
                for search in pending
            )
            histogram = compute_histogram(
                hashes.where(reduce(or_, range_filters)), shift
            )
    return {
        stratum: [search.high if search.rank else None for search in group]
        for stratum, group in searches.items()
    }
