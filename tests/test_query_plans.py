"""Check that physical plans minimize scans and shuffles and keep text processing in the JVM."""

import re

import pytest

from newsloom.queries import chat, corpus


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(query):
        query(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query, n_shuffles",
    [
        (corpus.sample_articles, 0),
        (corpus.clean_missing_and_duplicates, 1),
        (chat.parse_reply_markers, 1),
    ],
)
def test_plan_has_expected_shuffles_and_no_expensive_operators(
    plan_of, query, n_shuffles
):
    plan = plan_of(query)
    assert count_shuffles(plan) == n_shuffles
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)
