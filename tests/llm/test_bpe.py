import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from newsloom.llm.bpe import BpeCodec, MergeTable, Vocabulary
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    random_text,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1f",
    "\u00a0",
    "'s",
    "'",
    "the",
    "aaa",
    "7",
    "é",
    "!",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=14
).map("".join)


@pytest.fixture(scope="module")
def own(byte_vocabulary):
    return Vocabulary(Path(byte_vocabulary).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def library(byte_vocabulary):
    return Tokenizer.from_file(byte_vocabulary)


def test_merges_by_rank_then_position_and_skips_stale_entries():
    assert MergeTable([(2, 3, 23), (1, 2, 12)], 24).apply([1, 2, 3]) == [1, 23]
    assert MergeTable([(1, 1, 2), (2, 1, 3)], 4).apply([1, 1, 1, 1, 1]) == [2, 3]
    assert MergeTable([], 0).apply([]) == []


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXT_STRATEGY, max_size=4))
def test_encode_matches_reference_tokenizer_and_round_trips(own, library, texts):
    ids = own.encode_batch(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert own.decode_batch(ids).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300), max_size=12))
def test_decode_matches_reference_tokenizer_for_arbitrary_ids(own, library, ids):
    decoded = own.decode_batch(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_handles_edge_case_rows(spark, documents, byte_vocabulary, library, any_limits):
    texts = [
        *EDGE_CASE_TEXTS,
        (None, "twice"),
        (None, "twice"),
        random_text(random.Random(0), 20_000),
        "ab" * 100_000,
    ]
    codec = BpeCodec(spark, byte_vocabulary)
    encoded_df = with_clashing_columns(documents(texts)).withColumn(
        "ids", codec.encode("text")
    )
    rows = encoded_df.withColumn("decoded", codec.decode("ids")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")
    assert_clashing_columns_preserved(rows)


def test_handles_null_ids_and_empty_input(spark, documents, byte_vocabulary):
    codec = BpeCodec(spark, byte_vocabulary)
    ids_df = spark.createDataFrame([(None,), ([64, None, -1, 65],)], "ids array<int>")
    assert [row[0] for row in ids_df.select(codec.decode("ids")).collect()] == [
        "",
        "ab",
    ]
    assert documents([]).select(codec.round_trip("text")).collect() == []


def test_rejects_non_byte_level_vocabulary(spark, word_vocabulary):
    with pytest.raises(ValueError, match="byte-level"):
        BpeCodec(spark, word_vocabulary)
