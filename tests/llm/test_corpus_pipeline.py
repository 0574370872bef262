"""Tests for the corpus pipeline. The corpus is synthetic and uses a nonsense word as its toxic term."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from newsloom.llm.tables import SCHEMAS, read_table
from newsloom.sources.tables import table_path
from tests.llm.samples import (
    assert_clashing_columns_preserved,
    random_text,
    with_clashing_columns,
)


def write_tables(spark, output_dir, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            table_path(output_dir, name)
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = random.Random(0)
    benchmark_item = random_text(rng, 30)
    original = random_text(rng, 200)
    texts = [
        f"{random_text(rng, 25)}{' snarkle' * (doc_id % 4 == 0)}\nAll rights reserved."
        for doc_id in range(200)
    ]
    texts += [
        original,
        original,
        f"{original} and some more",
        f"{random_text(rng, 90)} {benchmark_item}",
        None,
        "",
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (i, text, None, "web", None if text is None else len(text))
            for i, text in enumerate(texts)
        ],
        labels=[(doc_id, None, int(doc_id % 4 == 0)) for doc_id in range(160)],
        benchmark=[(0, benchmark_item)],
    )


def test_each_stage_removes_expected_documents(spark, corpus_dir):
    docs_df = with_clashing_columns(
        read_table(spark, corpus_dir, "documents")
    ).withColumn("score", lit("mine"))
    input_dtypes = docs_df.dtypes
    remaining_ids = set(range(206))
    removed_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(spark, docs_df, corpus_dir).checkpoint()
        rows = docs_df.collect()
        removed_by_stage.append(remaining_ids - {row.doc_id for row in rows})
        remaining_ids -= removed_by_stage[-1]
        assert docs_df.dtypes == input_dtypes and len(rows) == len(remaining_ids)
    assert removed_by_stage == [set(range(0, 200, 4)), {201}, {202}, {203}]
    assert [row.doc_id for row in rows if "reserved" in (row.text or "")] == [1]
    assert all(
        row.score == "mine" and row.n_chars == len(row.text)
        for row in rows
        if row.text is not None
    )
    assert_clashing_columns_preserved(rows)


def test_run_encodes_remaining_documents_and_resumes(
    spark, corpus_dir, tmp_path, monkeypatch
):
    encoded = corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).collect()
    assert len(encoded) == 153
    assert all(
        row.decodes_to_text and row.n_tokens == len(row.token_ids) for row in encoded
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert sorted(
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).collect()
    ) == sorted(encoded)


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents=[], labels=[], benchmark=[])
    ).isEmpty()
