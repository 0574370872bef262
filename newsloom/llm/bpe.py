"""Byte-level byte-pair encoding and decoding of a text column."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Sequence
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from newsloom.llm.batches import (
    WordCache,
    build_list_array,
    map_texts,
    cache_per_worker,
)

# Byte-level vocabularies map these bytes to themselves and all others to code points starting at 256.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# A space followed by a word always starts a new pre-token, so it is safe to split there.
_WORD_START = re.compile(r" (?=\S)")
_MERGED_SENTINEL = -1
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
_DECODE_BATCH_ROWS = 256


class BpeCodec:
    """Column expressions that encode and decode text with the byte-level vocabulary in ``tokenizer_path``.

    The file is read on the driver and broadcast. Encoding and decoding run row by row without a
    shuffle, in O(n log n) time in the length of the longest word. ``cached_words`` trades worker
    memory (about 170 bytes per word) for speed and does not affect the result.
    """

    def __init__(
        self, spark: SparkSession, tokenizer_path: str, cached_words: int | None = None
    ):
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        _require_plain_byte_level(json.loads(definition))
        self._spark = spark
        self._vocabulary = cache_per_worker(
            spark, partial(Vocabulary, cached_words=cached_words), definition
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null or empty text yields no ids; special tokens map to their own ids."""
        get_vocabulary = self._vocabulary
        return map_texts(
            self._spark,
            text,
            lambda texts: get_vocabulary().encode_batch(texts),
            "array<int>",
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text.

        A null array yields ''. Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        get_vocabulary = self._vocabulary

        @arrow_udf("string")
        def decode(id_lists: pa.Array) -> pa.Array:
            return get_vocabulary().decode_batch(id_lists)

        return decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one pass, returning a struct of ``token_ids`` and ``decoded``."""
        get_vocabulary = self._vocabulary

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = get_vocabulary().encode_batch(texts)
            return pa.StructArray.from_arrays(
                [ids, get_vocabulary().decode_batch(ids)], ["token_ids", "decoded"]
            )

        return map_texts(
            self._spark, text, encode_and_decode, "token_ids array<int>, decoded string"
        )


class MergeTable:
    """BPE merge rules, given as ``(left, right, merged)`` symbols in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], n_symbols: int):
        self._merged = [merged for _, _, merged in merges]
        # The extra last entry is indexed by ``_MERGED_SENTINEL``, which has no merges.
        self._ranks = [{} for _ in range(n_symbols + 1)]
        for rank, (left, right, _) in enumerate(merges):
            self._ranks[left][right] = rank << _POSITION_BITS

    def apply(self, symbols: list[int]) -> list[int]:
        """Apply merges until none remain, lowest rank first and leftmost on ties. Mutates ``symbols``.

        The symbols form a doubly linked list, and a priority queue holds the rank and position of each
        mergeable pair. An entry whose pair has changed since it was queued is stale and is skipped.
        """
        ranks, merged_by_rank = self._ranks, self._merged
        queue = [
            ranks[left][right] + i
            for i, (left, right) in enumerate(pairwise(symbols))
            if right in ranks[left]
        ]
        heapify(queue)
        # One sentinel terminates both ends of the linked list, since index -1 wraps around to it.
        symbols.append(_MERGED_SENTINEL)
        prev_positions = list(range(-1, len(symbols)))
        next_positions = list(range(1, len(symbols)))
        while queue:
            entry = heappop(queue)
            pos = entry & _POSITION_MASK
            right_pos = next_positions[pos]
            if ranks[symbols[pos]].get(symbols[right_pos]) != entry - pos:
                continue
            symbols[pos] = merged = merged_by_rank[entry >> _POSITION_BITS]
            symbols[right_pos] = _MERGED_SENTINEL
            prev_pos = prev_positions[pos]
            next_pos = next_positions[right_pos]
            next_positions[pos], prev_positions[next_pos] = next_pos, pos
            if (rank := ranks[symbols[prev_pos]].get(merged)) is not None:
                heappush(queue, rank + prev_pos)
            if (rank := ranks[merged].get(symbols[next_pos])) is not None:
                heappush(queue, rank + pos)
        return [symbol for symbol in symbols if symbol != _MERGED_SENTINEL]


class Vocabulary:
    """Worker-side merge rules and token strings, parsed from a tokenizer definition."""

    def __init__(self, definition: str, cached_words: int | None = None):
        parsed = json.loads(definition)
        self._ids = ids = parsed["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in parsed["model"]["merges"]
        )
        self._merges = MergeTable(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], max(ids.values()) + 1
        )
        self._specials = {
            token["content"]: token["id"] for token in parsed["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Pre-tokenize with the tokenizers library, since what counts as a letter depends on the Unicode version.
        self._pre_tokens = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._spaced_words = WordCache(self._encode_spaced_word, cached_words)

        remapped_bytes = (byte for byte in range(256) if byte not in _VISIBLE_BYTES)
        to_latin1 = dict(enumerate(remapped_bytes, 256))
        id_to_bytes = {
            token_id: token.translate(to_latin1).encode("latin-1")
            for token, token_id in ids.items()
        }
        self._byte_ids = {
            raw[0]: token_id for token_id, raw in id_to_bytes.items() if len(raw) == 1
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._specials.items()
        }
        self._strings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)], pa.binary()
        )

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        encoded = [self._encode(text) for text in texts.to_pylist()]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        return build_list_array(
            [len(document) // ids.itemsize for document in encoded], ids
        )

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        texts, empty_id = [], len(self._strings) - 1
        for start in range(0, len(id_lists), _DECODE_BATCH_ROWS):
            chunk = id_lists.slice(start, _DECODE_BATCH_ROWS)
            ids = chunk.flatten().fill_null(empty_id).to_numpy()
            tokens = self._strings.take(
                np.where((ids >= 0) & (ids < empty_id), ids, empty_id)
            )
            joined = pc.binary_join(
                build_list_array(chunk.value_lengths().fill_null(0).to_numpy(), tokens),
                b"",
            )
            texts += [text.decode(errors="replace") for text in joined.to_pylist()]
        return pa.array(texts, pa.string())

    def _encode(self, text: str) -> bytes:
        encoded = []
        for i, segment in enumerate(self._special.split(text)):
            if i % 2:
                encoded.append(array("i", [self._specials[segment]]))
            else:
                words = iter(_WORD_START.split(segment))
                encoded.append(self._encode_piece(next(words)))
                encoded += map(self._spaced_words.__getitem__, words)
        return b"".join(encoded)

    def _encode_spaced_word(self, word: str) -> bytes:
        """Encode ``word`` with a leading space. Letters form one pre-token, a trailing punctuation mark another."""
        if word.isalpha():
            return array(
                "i",
                self._merges.apply(
                    [self._byte_ids[byte] for byte in f" {word}".encode()]
                ),
            ).tobytes()
        if word[-1] in punctuation and word[:-1].isalpha():
            return self._spaced_words[word[:-1]] + array(
                "i", [self._byte_ids[ord(word[-1])]]
            )
        return self._encode_piece(f" {word}")

    def _encode_piece(self, piece: str) -> bytes:
        ids = array("i")
        for pre_token, _ in self._pre_tokens(piece):
            ids.fromlist(
                self._merges.apply([self._ids[symbol] for symbol in pre_token])
            )
        return ids.tobytes()


def _require_plain_byte_level(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = (
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        pre_tokenizer.get("use_regex") is False,
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in definition["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    )
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or "merges" not in model
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only plain byte-level BPE vocabularies without a normalizer are supported."
        )
