"""Batch text encoding with the tokenizers library, deduplicating words when that gives identical results."""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from newsloom.llm.batches import WordCache

_WORDS_PER_CALL = 1000
_PUNCTUATION = ".,;:!?"
# Latin, Greek and Cyrillic letters that are unchanged by NFC and lowercase to a single letter.
_LETTER_RANGES = ("ÀÖ", "Øö", "øį", "ıſ", "ΑΡ", "ΣΩ", "άώ", "Ѐџ")
PLAIN_LETTERS = ascii_letters + "".join(
    chr(n) for low, high in _LETTER_RANGES for n in range(ord(low), ord(high) + 1)
)
# Pipeline config of a tokenizer that lowercases, drops whitespace and splits off punctuation.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


class TextEncoder:
    """Batch encoder matching ``Tokenizer.encode(text, add_special_tokens=False)`` for any tokenizer definition.

    A tokenizer with the pipeline above encodes each word independently, so only the distinct words in
    a batch need encoding. Words made of ``PLAIN_LETTERS`` need no normalization beyond lowercasing
    and are passed to the tokenizer model in bulk.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.is_wordwise = _is_wordwise(json.loads(definition))
        if self.is_wordwise:
            self._other_words = WordCache(self._encode_one)
            self._merger = Tokenizer(tokenizer.model)
            self._merger.pre_tokenizer = pre_tokenizers.Sequence(
                [
                    pre_tokenizers.WhitespaceSplit(),
                    pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
                ]
            )
            vocabulary = tokenizer.get_vocab()
            suffix = tokenizer.model.end_of_word_suffix
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return each text's token ids as packed unsigned 32-bit integers. The texts must not be null."""
        if not self.is_wordwise:
            return _encode_each(self._encode_one, texts)
        words = pc.ascii_split_whitespace(texts)
        return pc.binary_join(
            pa.ListArray.from_arrays(
                words.offsets, _encode_distinct(self._words, words.flatten())
            ),
            b"",
        )

    def _words(self, words: pa.Array) -> pa.BinaryArray:
        suffixes = pc.utf8_ltrim(words, PLAIN_LETTERS)
        is_plain = pc.equal(pc.utf8_ltrim(suffixes, _PUNCTUATION), "")
        stems = pc.utf8_lower(
            pc.if_else(is_plain, pc.utf8_rtrim(words, _PUNCTUATION), "")
        )
        remainder_ids = _encode_distinct(
            lambda values: _encode_each(self._other_words.__getitem__, values),
            pc.if_else(is_plain, suffixes, words),
        )
        return pc.binary_join_element_wise(
            _encode_distinct(self._stems, stems), remainder_ids, b""
        )

    def _stems(self, stems: pa.Array) -> pa.BinaryArray:
        stem_array = stems.to_numpy(zero_copy_only=False)
        ids = array("I")
        for start in range(0, len(stem_array), _WORDS_PER_CALL):
            ids.fromlist(
                self._merger.encode_batch_fast(
                    [" ".join(stem_array[start : start + _WORDS_PER_CALL])]
                )[0].ids
            )
        word_ends = (
            np.concatenate([[0], np.flatnonzero(self._ends_word[np.asarray(ids)]) + 1])
            * ids.itemsize
        )
        offsets = word_ends[
            np.concatenate([[0], np.cumsum(pc.binary_length(stems).to_numpy() > 0)])
        ]
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.binary(), len(stems), buffers)

    def _encode_one(self, text: bytes) -> bytes:
        return array(
            "I", self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        ).tobytes()


def _encode_each(encode: Callable[[bytes], bytes], texts: pa.Array) -> pa.BinaryArray:
    return pa.array(
        map(encode, texts.cast(pa.binary()).to_numpy(zero_copy_only=False)), pa.binary()
    )


def _encode_distinct(
    encode: Callable[[pa.Array], pa.BinaryArray], values: pa.Array
) -> pa.BinaryArray:
    dict_array = values.dictionary_encode()
    return encode(dict_array.dictionary).take(dict_array.indices)


def _is_wordwise(definition: dict) -> bool:
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    return bool(
        (definition["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and definition["model"].get("end_of_word_suffix")
        and not definition["model"].get("dropout")
        and all(
            token.startswith("<") and token.split() == [token] for token in added_tokens
        )
    )
