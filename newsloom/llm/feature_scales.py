"""Scale binary features by their log-count ratio between two classes (after Wang and Manning, 2012).

A text has thousands of features, but its label depends on only a few. Without scaling, the model
spreads weight over all of them, and a rare but predictive word never overcomes the L1 penalty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

SMOOTHING_EXAMPLES = 2.0
# A feature is scaled by how far its likelihood ratio between the classes exceeds this value.
MIN_RATIO = 2.0
# Common features get a small extra scale: even if none is predictive alone, together they encode text length.
COMMON_FEATURE_MIN_DOCS = 30
COMMON_FEATURE_SCALE = 0.15
_NUM_BLOCKS = 16


class Example(NamedTuple):
    """A text's distinct ``features`` and its ``label`` (0 or 1). ``draw`` is a deterministic sort key."""

    draw: int
    features: np.ndarray
    label: int


def compute_scales(counts: np.ndarray, class_sizes: tuple[int, int]) -> np.ndarray:
    """Compute each feature's scale from document ``counts``, with one row per label and one column per feature."""
    class_priors = np.array(class_sizes)[:, None] / max(sum(class_sizes), 1)
    doc_freq = counts.sum(axis=0)
    log_lifts = np.log(
        (counts + SMOOTHING_EXAMPLES) / (class_priors * doc_freq + SMOOTHING_EXAMPLES)
    )
    excess_log_ratio = np.maximum(
        np.abs(log_lifts[1] - log_lifts[0]) - np.log(MIN_RATIO), 0
    )
    return excess_log_ratio * (doc_freq > 1) + COMMON_FEATURE_SCALE * (
        doc_freq >= COMMON_FEATURE_MIN_DOCS
    )


def fit_scales(
    shards: DataFrame,
    extract_examples: Callable[[pa.RecordBatch], Iterable[Example]],
    n_features: int,
    class_sizes: tuple[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features with a nonzero scale over all ``shards`` (at most ``n_features``) and their scales.

    Nearly every hash bucket occurs in every shard, so counts are shuffled as compressed dense blocks.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, n_features), np.uint32)
        for batch in batches:
            for example in extract_examples(batch):
                counts[example.label, example.features] += 1
        blocks = [
            zstandard.compress(counts[:, block::_NUM_BLOCKS].tobytes())
            for block in range(_NUM_BLOCKS)
        ]
        yield pa.record_batch({"block": np.arange(_NUM_BLOCKS), "counts": blocks})

    def compute_block_scales(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for row in (row for batch in batches for row in batch.to_pylist()):
            totals[row["block"]] += np.frombuffer(
                zstandard.decompress(row["counts"]), np.uint32
            ).reshape(2, -1)
        for block, counts in totals.items():
            scales = compute_scales(counts, class_sizes).astype(np.float32)
            nonzero = np.flatnonzero(scales).astype(np.int32)
            yield pa.record_batch(
                {"feature": block + _NUM_BLOCKS * nonzero, "scale": scales[nonzero]}
            )

    block_counts = shards.mapInArrow(
        count_features, "block bigint, counts binary"
    ).repartition("block")
    features, scales = (
        block_counts.mapInArrow(compute_block_scales, "feature int, scale float")
        .toArrow()
        .columns
    )
    return features.to_numpy(), scales.to_numpy()
