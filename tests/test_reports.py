"""Side outputs written by queries must be consistent with the query results."""

import csv
import json

import numpy as np
import pytest

from newsloom.operators import explain
from newsloom.queries import chat, chat_sql, corpus
from tests.comparing import assert_tables_equal, run_sql
from tests.outputs import read_metrics


def test_shape_report_matches_feature_dimensions(spark, small_dir, query_folder):
    n_valid = (
        corpus.align_features_with_articles(spark, small_dir)
        .filter("status = 'ok'")
        .count()
    )
    assert {str(n_valid), "100"} <= set(
        read_metrics(query_folder, "shape.txt").values()
    )


def test_json_lines_export_matches_conversation_history(spark, small_dir, query_folder):
    histories = {
        row["conv_id"]: row
        for row in chat.conversation_history(spark, small_dir).toArrow().to_pylist()
    }
    lines = spark.read.text(query_folder.path("conversations.json")).collect()
    assert {
        row["conv_id"]: row for row in (json.loads(line.value) for line in lines)
    } == histories


def test_chat_replay_writes_expected_interest_profiles(spark, small_dir, query_folder):
    chat.replay_chat_turns(spark, small_dir)
    expected = run_sql(chat_sql.CHAT_INTEREST_PROFILES, small_dir)
    assert_tables_equal(query_folder.read_table("interests").toArrow(), expected)


def test_crosstab_supports_high_cardinality_categories(spark):
    category_expr = (
        "CASE id WHEN 0 THEN 'a,\"b\"' WHEN 1 THEN 'C2' ELSE concat('c', id) END"
    )
    df = spark.range(25_000).selectExpr(
        "int(id % 2) AS cluster", f"{category_expr} AS category"
    )
    lines_df = explain.pivot_to_csv_lines(
        explain.compute_category_distribution(df, "cluster"),
        "cluster",
        "category",
        "share",
    )
    header, *data_rows = csv.reader(row.line for row in lines_df.collect())
    assert header[:4] == ["cluster", "C2", 'a,"b"', "c10"] and len(header) == 25_001
    assert [row[:3] for row in data_rows] == [
        ["0", "0.0", "8.0E-5"],
        ["1", "8.0E-5", "0.0"],
    ]
