"""Predefined queries, each applying one operator to a full table in ``data_dir``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from newsloom.llm.bpe import BpeCodec
from newsloom.llm.decontamination import index_benchmark
from newsloom.llm.jaccard_join import jaccard_components
from newsloom.llm.line_dedup import dedup_lines
from newsloom.llm.tables import read_table
from newsloom.llm.token_store import write_token_store
from newsloom.llm.toxicity import ToxicityModel, fit_toxicity
from newsloom.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from newsloom.llm.vector_search import nearest_neighbours
from newsloom.operators.partitioning import spread
from newsloom.sources.folder import JobFolder

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    docs = _read_documents(spark, data_dir)
    scored = train_toxicity_model(docs, read_table(spark, data_dir, "labels")).score(
        docs
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule (if any), verdict and model scores."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "reject_chance"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at a Jaccard threshold of 0.9 over three-word shingles."""
    return jaccard_components(
        _read_documents(spark, data_dir), threshold=0.9, shingle_words=3
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all token ids to a new store, then read back each document's offset, token count and checksum."""
    store = write_token_store(
        read_table(spark, data_dir, "documents"),
        JobFolder.fresh(spark, "token_ids"),
        get_tokenizer_path(WORD_VOCABULARY, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that are within one edit of an earlier line."""
    return dedup_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "text", "n_removed_lines", "n_near_lines"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth vector."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 20 = 0"), embeddings, k=20)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and highest similarity."""
    flagged = index_benchmark(read_table(spark, data_dir, "benchmark")).flag(
        _read_documents(spark, data_dir)
    )
    return flagged.select("doc_id", "contaminated", "item_ids", "similarity")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, and SHA-256 digests of its token ids and decoded text."""
    codec = BpeCodec(spark, get_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    tokenized = _read_documents(spark, data_dir).select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return tokenized.select(
        "doc_id",
        size("coded.token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("coded.token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


QUERIES = (
    toxicity_scores,
    url_verdicts,
    near_duplicate_components,
    stored_token_ids,
    deduplicated_lines,
    embedding_neighbours,
    benchmark_contamination,
    bpe_round_trip,
)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the classifier on three quarters of the labels, holding out the rest for evaluation."""
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"), "doc_id").select(
        "doc_id", "text"
    )
