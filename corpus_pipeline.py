"""Training corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve the input schema.
Null and empty texts pass every filter and produce no tokens. Rows with the same id and text are
kept or dropped together.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from newsloom.llm.bpe import BpeCodec
from newsloom.llm.decontamination import index_benchmark, add_item_fragments
from newsloom.llm.jaccard_join import drop_near_duplicates
from newsloom.llm.line_dedup import dedup_lines
from newsloom.llm.queries import (
    BYTE_VOCABULARY,
    get_tokenizer_path,
    train_toxicity_model,
)
from newsloom.llm.tables import read_table
from newsloom.operators.partitioning import spread
from newsloom.session import build_session
from newsloom.sources.folder import JobFolder

# Executor heaps are fully expanded after the earlier stages, so keep the encoder's word cache small.
CACHED_WORDS = 150_000


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop documents that score 0.3 or higher.

    If there are no usable labels, all documents are kept.
    """
    docs = spread(docs, "doc_id")
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return _unnest_columns(
        model.score(_nest_columns(docs), threshold=0.3).filter("predicted = 0")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents left blank as a result."""
    deduped_df = dedup_lines(_nest_columns(docs), max_edits=1)
    is_unchanged = col("n_removed_lines") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    updated_df = deduped_df.withColumn("row", col("row").withField("n_chars", n_chars))
    return _unnest_columns(updated_df.filter(is_unchanged | col("text").rlike(r"\S")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item (similarity threshold 0.8, five-word shingles).

    Item fragments are matched too, since line deduplication may have removed the rest of the item.
    """
    index = index_benchmark(
        add_item_fragments(read_table(spark, sf_dir, "benchmark")), shingle_words=5
    )
    return _unnest_columns(
        index.flag(_nest_columns(docs), threshold=0.8).filter("NOT contaminated")
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's byte-level ``token_ids`` and a round-trip check. Null text is treated as empty."""
    codec = BpeCodec(spark, get_tokenizer_path(BYTE_VOCABULARY), CACHED_WORDS)
    encoded_df = docs.select("doc_id", "text", codec.round_trip("text").alias("coded"))
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(coded.token_ids)) AS n_tokens",
        "coded.token_ids",
        "coded.decoded = coalesce(text, '') AS decodes_to_text",
    )


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to Parquet for the next stage to read.

    Results go to a new directory under ``spark.checkpoint.dir`` by default. If ``output`` is given,
    they go there instead, and an interrupted run resumes after its last completed stage.
    """
    folder = (
        JobFolder(spark, output)
        if output
        else JobFolder.fresh(spark, "corpus_pipeline")
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        completed_attempt = folder.child(name).finished_attempt("documents")
        if completed_attempt:
            docs = completed_attempt.read_table("documents")
        else:
            docs = (
                folder.child(name)
                .new_attempt()
                .write_table("documents", stage(spark, docs, sf_dir))
            )
    return docs


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with operator output columns."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unnest_columns(nested_df: DataFrame) -> DataFrame:
    return nested_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a clean corpus."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder with documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for each stage's result; reuse it to resume",
    )
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables, arguments.output)
