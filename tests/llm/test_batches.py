import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from newsloom.llm import batches


def test_slices_cover_batch_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(batches, "RUN_BYTES", 500)
    texts = pa.array(["a" * 100, None, "b" * 2000, "c" * 600, ""])
    assert [(s.start, s.stop) for s in batches.iter_text_slices(texts)] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 5),
    ]


def test_arrow_batch_size_is_limited_for_long_texts(spark):
    @arrow_udf("bigint")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    batches.limit_arrow_batch_size(spark)
    texts = spark.range(0, 300, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    assert (
        texts.select(F.max(batch_bytes("text"))).first()[0] < 1.1 * batches.BATCH_BYTES
    )


def test_map_texts_sanitizes_nulls_and_invalid_utf8(spark):
    # Deliberately malformed input: the byte 0xFF never occurs in valid UTF-8.
    texts = spark.sql("SELECT explode(array(NULL, CAST(X'61FF' AS string))) AS text")
    escaped = batches.map_texts(
        spark, "text", lambda chunk: pa.array(map(ascii, chunk.to_pylist())), "string"
    )
    assert [row[0] for row in texts.select(escaped).collect()] == ["''", r"'a\ufffd'"]


def test_word_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(batches, "CACHED_WORDS", 5)
    cache = batches.WordCache(str.encode)
    assert [cache[str(number)] for number in range(200)] == [
        b"%d" % number for number in range(200)
    ]
    assert len(cache) == 5
