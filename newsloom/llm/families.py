"""Block shingle sets into candidate groups (families) so that similar sets always share a group.

All sets at one size level are hash-partitioned into the same number of parts. Sets that differ in
at most h elements agree on all but h parts. If each set emits its h + 1 + s largest parts as blocking
keys, two similar sets share s + 1 keys, and still share one after each drops its s most frequent.
Dropping those keys prevents boilerplate from connecting unrelated documents. Blocking only limits
which sets are compared; no similar pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_union,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    struct,
)

from newsloom.functions.vectors import constant_array
from newsloom.llm.batches import (
    combine_hashes,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from newsloom.llm.shingle_sets import ShingleSets, max_differences
from newsloom.operators.components import connected_components

# Level n covers set sizes of bit length n. A blocking key stores its level in the low bits.
_NUM_LEVELS = 32
_MAX_COUNT = np.iinfo(np.int64).max


def compute_blocking_keys(sets: ShingleSets, threshold: Fraction) -> pa.ListArray:
    """Return each set's blocking keys for its own size level and every lower level that could contain a match."""
    sizes = sets.sizes
    levels = _size_level(sizes)
    min_levels = _size_level(-(-sizes * threshold.numerator // threshold.denominator))
    set_indices = [np.zeros(0, np.int64)]
    keys = [np.zeros(0, np.int64)]
    rows = np.flatnonzero(sizes)
    while len(rows):
        n_keys, level_keys = _select_largest_parts(
            sets.take(rows), levels[rows], threshold
        )
        set_indices.append(np.repeat(rows, n_keys))
        keys.append(level_keys)
        levels = levels - 1
        rows = rows[levels[rows] >= min_levels[rows]]
    set_indices = np.concatenate(set_indices)
    keys = np.concatenate(keys)
    return build_list_array(
        np.bincount(set_indices, minlength=len(sets)),
        keys[np.argsort(set_indices, kind="stable")],
    )


def find_candidate_groups(keyed_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Group distinct sets by their ``keys`` into ``(vertex, family)`` rows, omitting sets with no possible match."""
    keys = keyed_sets.select(explode("keys").alias("key"), "vertex")
    # Range-partition by key and vertex so that a hot key is spread over as many tasks as needed.
    sorted_keys = keys.repartitionByRange("key", "vertex").sortWithinPartitions("key")
    shared_keys = sorted_keys.mapInArrow(
        _filter_shared_keys, "vertex bigint, holders bigint, key bigint, hub bigint"
    )

    level = col("key").bitwiseAND(_NUM_LEVELS - 1).cast("int")
    rarest_first = sort_array(collect_list(struct("holders", "key", "hub")))["hub"]
    hubs = shared_keys.groupBy("vertex", level.alias("level")).agg(
        rarest_first.alias("hubs")
    )
    n_extra = constant_array(
        _num_extra_parts(np.arange(_NUM_LEVELS), threshold), "bigint"
    )[col("level")]
    rare_hubs = F.slice("hubs", 1, greatest(size("hubs") - n_extra, lit(0)).cast("int"))
    # Connect each set's hubs to the smallest one, so near-duplicates of a frequent text yield the same few edges.
    edges = hubs.select(
        array_min(rare_hubs).alias("a"),
        explode(array_union(rare_hubs, array("vertex"))).alias("b"),
    )
    return connected_components(edges.filter("a != b").distinct()).toDF(
        "vertex", "family"
    )


def _size_level(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64)


def _num_extra_parts(levels: np.ndarray, threshold: Fraction) -> np.ndarray:
    return (max_differences(2**levels - 1, threshold) + 3) // 4


def _select_largest_parts(
    sets: ShingleSets, levels: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of parts selected for each set at its given level, and the keys of those parts."""
    sizes = sets.sizes
    n_parts = 3 * max_differences(2**levels - 1, threshold) // 2 + 8
    n_selected = np.minimum(
        max_differences(sizes, threshold) + 1 + _num_extra_parts(levels, threshold),
        n_parts,
    )
    part_offsets = lengths_to_offsets(n_parts)

    # A part is a range of hash values, so its elements are contiguous in the sorted set.
    parts = (sets.values >> np.uint64(34)).view(np.int64) * np.repeat(
        n_parts, sizes
    ) >> 30
    part_sizes = np.bincount(
        parts + np.repeat(part_offsets[:-1], sizes), minlength=part_offsets[-1]
    )
    bounds = lengths_to_offsets(part_sizes)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(sets.values)])

    largest_first = np.argsort(
        np.repeat(np.arange(len(sets)) << 32, n_parts) - part_sizes, kind="stable"
    )
    selected = largest_first[concat_ranges(part_offsets[:-1], n_selected)]
    part_ids = selected - np.repeat(part_offsets[:-1], n_selected)
    keys = combine_hashes(
        sums[bounds[selected + 1]] - sums[bounds[selected]],
        part_ids.view(np.uint64) + np.uint64(1),
    )
    return n_selected, keys.view(np.int64) & -_NUM_LEVELS | np.repeat(
        levels, n_selected
    )


def _filter_shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep keys shared by several sets and assign each a representative vertex, ``hub``. Rows must be sorted by key.

    The first and last keys of a batch may continue in other batches. They are given the maximum count
    and use the key itself as the hub, so that all batches containing them agree.
    """
    for batch in batches:
        keys = batch["key"].to_numpy()
        vertices = batch["vertex"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        lengths = np.diff(starts, append=len(keys))
        counts = lengths.copy()
        hubs = np.minimum.reduceat(vertices, starts)
        counts[[0, -1]], hubs[[0, -1]] = _MAX_COUNT, keys[[0, -1]]
        columns = {
            "vertex": vertices,
            "holders": counts.repeat(lengths),
            "key": keys,
            "hub": hubs.repeat(lengths),
        }
        yield pa.record_batch(columns).filter(columns["holders"] > 1)
