"""Task-local sets of hashed word shingles, and Jaccard similarity bounds for pruning comparisons."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsloom.llm.batches import (
    combine_hashes,
    hash_words,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
)

# With this many bits per allowed difference, hash collisions mask about 10% of the differences.
_BITS_PER_DIFFERENCE = 8


@dataclass(frozen=True)
class ShingleSets:
    """Sorted arrays of distinct 64-bit hashes, stored contiguously and indexed by offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_arrays(cls, arrays: Sequence[np.ndarray]) -> ShingleSets:
        return cls(
            np.concatenate([np.zeros(0, np.uint64), *arrays]),
            lengths_to_offsets([len(a) for a in arrays]),
        )

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build each text's set of ``width``-word shingles; a text with fewer words forms a single shingle."""
        return cls.of_arrays(
            [
                hashes
                for batch in iter_text_slices(texts)
                for hashes in _hash_shingles(texts[batch], width)
            ]
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> ShingleSets:
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        return ShingleSets(
            self.values[concat_ranges(self.offsets[rows], sizes)],
            lengths_to_offsets(sizes),
        )

    def bitmaps(self, n_words: int) -> np.ndarray:
        """Return a bitmap of ``n_words`` 64-bit words per set, in which each element toggles the bit it hashes to."""
        word_idx = (self.values >> np.uint64(6)) % np.uint64(n_words)
        flat_idx = np.repeat(
            np.arange(len(self)) * n_words, self.sizes
        ) + word_idx.view(np.int64)
        bitmaps = np.zeros(len(self) * n_words, np.uint64)
        np.bitwise_xor.at(
            bitmaps, flat_idx, np.uint64(1) << (self.values & np.uint64(63))
        )
        return bitmaps.reshape(-1, n_words)

    def majority(self) -> np.ndarray:
        """Return the elements that occur in more than half of the sets."""
        elements, counts = np.unique(self.values, return_counts=True)
        return elements[2 * counts > len(self)]

    def departures(self) -> ShingleSets:
        """Return each set's symmetric difference from the majority set, which preserves pairwise differences."""
        majority = self.majority()
        return self.of_arrays(
            [
                np.setxor1d(self[row], majority, assume_unique=True)
                for row in range(len(self))
            ]
        )

    def overlaps(self, probe: np.ndarray) -> np.ndarray:
        """Return the size of each set's intersection with the sorted array ``probe``."""
        if not len(probe):
            return np.zeros(len(self), np.int64)
        in_probe = probe[np.searchsorted(probe[:-1], self.values)] == self.values
        return np.diff(lengths_to_offsets(in_probe)[self.offsets])


def max_differences(size, threshold: Fraction):
    """Return the maximum symmetric difference between a set of this size and any set matching it at ``threshold``."""
    return size * (threshold.denominator - threshold.numerator) // threshold.numerator


def find_similar_pairs(
    sets: ShingleSets, left: np.ndarray, right: np.ndarray | None, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``left`` and ``right`` row pairs that meet ``threshold``; self-join ``left`` if ``right`` is None.

    The Hamming distance between two bitmaps is at most the size of their sets' symmetric difference,
    which gives an upper bound on the overlap. Only pairs that pass this filter are intersected. Near
    duplicates differ little from the majority set, so their short deltas are intersected instead.
    """
    sizes = sets.sizes

    def meets_threshold(
        size_a: np.ndarray, size_b: np.ndarray, differences: np.ndarray
    ) -> np.ndarray:
        overlap = np.minimum(
            (size_a + size_b - differences) // 2, np.minimum(size_a, size_b)
        )
        return (overlap > 0) & (
            overlap * threshold.denominator
            >= (size_a + size_b - overlap) * threshold.numerator
        )

    right_rows = left if right is None else right
    differing_bits = np.zeros((len(left), len(right_rows)), np.int32)
    for word in sets.bitmaps(
        1 + _BITS_PER_DIFFERENCE * max_differences(int(sizes.max()), threshold) // 64
    ).T:
        differing_bits += np.bitwise_count(word[left, None] ^ word[right_rows])
    pair_mask = meets_threshold(sizes[left, None], sizes[right_rows], differing_bits)
    if right is None:
        pair_mask = np.triu(pair_mask, 1)

    if pair_mask.any():
        deltas = sets.departures()
        for position in np.flatnonzero(pair_mask.any(axis=1)):
            left_delta = deltas[left[position]]
            columns = np.flatnonzero(pair_mask[position])
            right_deltas = deltas.take(right_rows[columns])
            differences = (
                len(left_delta)
                + right_deltas.sizes
                - 2 * right_deltas.overlaps(left_delta)
            )
            pair_mask[position, columns] = meets_threshold(
                sizes[left[position]], sizes[right_rows[columns]], differences
            )
    positions, columns = np.nonzero(pair_mask)
    return left[positions], right_rows[columns]


def _hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    word_hashes, rows = hash_words(
        pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    )
    n_words = np.bincount(rows, minlength=len(texts))
    # Zero-pad each text so that shingles never span two texts and short texts still fill one shingle.
    padded = np.zeros(len(word_hashes) + (len(texts) + 1) * width, np.uint64)
    padded[np.arange(len(word_hashes)) + rows * width] = word_hashes
    hashes = padded[:-width]
    for step in range(1, width):
        hashes = combine_hashes(hashes, padded[step : step - width])
    counts = np.maximum(n_words - width + 1, n_words > 0)
    shingle_sets = []
    for start, count in zip(
        lengths_to_offsets(n_words + width).tolist(), counts.tolist()
    ):
        sorted_hashes = np.sort(hashes[start : start + count])
        duplicate_idx = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
        shingle_sets.append(
            np.delete(sorted_hashes, duplicate_idx)
            if len(duplicate_idx)
            else sorted_hashes
        )
    return shingle_sets
