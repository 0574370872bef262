"""Helpers for processing Arrow batches of text inside a task with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from newsloom.llm.columns import sanitize_text

BATCH_BYTES = 5 << 20
RUN_BYTES = 1 << 20
CACHED_WORDS = 500_000
_ROW_BYTES = 64
_LONGEST_CACHED_WORD = 32
_MISSES_PER_CACHED_WORD = 16
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default suits narrow rows. A worker needs several times the batch size to process 64 MB of text.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def iter_text_slices(texts: pa.Array, size_factor: int = 1) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about ``size_factor * RUN_BYTES`` bytes."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    boundaries = (
        np.flatnonzero(np.diff(cumulative_bytes // (size_factor * RUN_BYTES))) + 1
    ).tolist()
    return (
        slice(start, stop) for start, stop in pairwise([0, *boundaries, len(texts)])
    )


def map_texts(
    spark: SparkSession,
    text: Column | str,
    convert: Callable[[pa.Array], pa.Array],
    result_type: str,
) -> Column:
    """Apply ``convert`` to ``sanitize_text(text)`` in chunks, using an Arrow UDF."""
    limit_arrow_batch_size(spark)

    @arrow_udf(result_type)
    def convert_batch(texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(
            [convert(texts[chunk]) for chunk in iter_text_slices(texts)]
        )

    return convert_batch(sanitize_text(text))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given lengths, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(
    lengths: Sequence[int] | np.ndarray, values: np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def hash_words(words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and the row index of every non-empty word, in input order."""
    flat_words = words.flatten()
    is_non_empty = pc.binary_length(flat_words).to_numpy() > 0
    dict_encoded = flat_words.dictionary_encode()
    distinct_words = dict_encoded.dictionary.cast(pa.binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    row_indices = np.repeat(np.arange(len(words)), words.value_lengths().to_numpy())
    return (
        hashes[dict_encoded.indices.to_numpy()[is_non_empty]],
        row_indices[is_non_empty],
    )


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = (first * _ODD_MULTIPLIER + second) * _ODD_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


class WordCache(dict):
    """Memoizes ``encode`` for up to ``size`` short words (``CACHED_WORDS`` by default).

    Frequent words tend to appear early, so a full cache stops admitting new entries. It is cleared
    after many misses, which lets it adapt when the language of the corpus changes.
    """

    def __init__(self, encode: Callable[[Hashable], bytes], size: int | None = None):
        super().__init__()
        self._encode = encode
        self._size = size or CACHED_WORDS
        self._misses = 0

    def __missing__(self, word: str | bytes) -> bytes:
        encoded = self._encode(word)
        self._misses += 1
        if self._misses % (_MISSES_PER_CACHED_WORD * self._size) == 0:
            self.clear()
        if len(self) < self._size and len(word) <= _LONGEST_CACHED_WORD:
            self[word] = encoded
        return encoded


def cache_per_worker[T](
    spark: SparkSession, build: Callable[[str], T], definition: str
) -> Callable[[], T]:
    """Broadcast ``definition`` and return a getter that lazily calls ``build(definition)`` once per worker.

    Workers keep their copy of a broadcast value between tasks, so the object cached in it is reused too.
    """
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["definition"])
        return cache["built"]

    return get_or_build
