"""Tests for text cleaning, tokenization and row-level transforms, using synthetic inputs with known outputs."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from newsloom.functions import chat, text
from newsloom.operators import cleaning, lexicon, profiling
from newsloom.operators.tfidf import VocabularyLimits, fit_vocabulary


def evaluate_expression(spark, expression, value):
    return (
        spark.createDataFrame(pa.table({"value": [value]}))
        .select(expression("value"))
        .first()[0]
    )


def interests(column):
    return chat.decode_keyword_mask(chat.keyword_mask(f"lower({column})"))


@pytest.mark.parametrize(
    "expression, value, expected",
    [
        (text.strip_tags, "a<br>b x<a\nb>y", "ab x<a\nb>y"),
        (text.strip_addresses, "see http://t.example/x now awwwx b", "see  now a b"),
        (
            text.strip_non_letters,
            "don't 42\N{NO-BREAK SPACE}x",
            "dont \N{NO-BREAK SPACE}x",
        ),
        (
            text.corpus_words,
            "I cannot, <b>Gonna</b> wannabe",
            ["can", "not", "gon", "wannabe"],
        ),
        (text.plain_words, "\N{KELVIN SIGN}elvin is <b>Hot</b>", ["elvin", "bhotb"]),
        (text.classifier_text, " \N{KELVIN SIGN}elvin  <b>2", " kelvin  b"),
        (text.with_word_pairs, ["a", "b", "c"], ["a", "b", "c", "a b", "b c"]),
        (text.word_count, " one\ttwo, 3 ", 3),
        (text.item_id, "Hello World", 157797),
        (interests, "He said Start", ["ai", "art"]),
        (chat.requested_categories, "no marker, here", []),
        (
            chat.requested_categories,
            f"x {chat.RECOMMENDATION_MARKER}a, b ,{chat.RECOMMENDATION_MARKER}c",
            ["a", "b", ""],
        ),
        (chat.shown_text, f"x {chat.RECOMMENDATION_MARKER}a", "x "),
    ],
)
def test_expression_returns_expected_value(spark, expression, value, expected):
    assert evaluate_expression(spark, expression, value) == expected


def test_rewrite_words_preserves_word_and_column_order(spark):
    data = {
        "id": [1, 2],
        "title": [["b", "x", "a"], []],
        "note": ["kept", None],
        "body": [["a", "c"], ["x"]],
    }
    rules_df = spark.sql("VALUES ('a', 'x'), ('x', NULL)").toDF("word", "replacement")
    rewritten_df = lexicon.rewrite_words(
        spark.createDataFrame(pa.table(data)), "id", ["title", "body"], rules_df
    )
    assert sorted(rewritten_df.collect()) == [
        (1, ["b", "x"], "kept", ["x", "c"]),
        (2, [], None, []),
    ]


def test_vocabulary_limits_are_inclusive_and_ties_break_alphabetically(spark):
    doc_freqs = {"all": 20, "most": 17, "b": 5, "a": 5, "rare": 4}
    terms = [
        [term for term, doc_freq in doc_freqs.items() if i < doc_freq]
        for i in range(20)
    ]
    limits = VocabularyLimits(max_terms=2, min_documents=5, max_document_percent=85)
    vocabulary_df = fit_vocabulary(
        spark.createDataFrame(pa.table({"terms": terms})), limits
    ).terms
    assert sorted(vocabulary_df.select("term_index", "term", "df").collect()) == [
        (0, "a", 5),
        (1, "most", 17),
    ]


def test_missing_values_are_filled_by_column_type(spark):
    df = spark.sql(
        "VALUES ('', string(NULL), int(NULL), date(NULL)), (NULL, 'x', 1, NULL)"
    )
    filled_df = cleaning.handle_missing_values(
        df.toDF("short_description", "authors", "views", "date")
    )
    assert filled_df.collect() == [("", "", 0, None)]
    with pytest.raises(ValueError, match="short_description"):
        cleaning.handle_missing_values(df)


def test_histogram_of_constant_column_spans_unit_range(spark):
    bins = sorted(
        profiling.histogram(spark.range(3).select(lit(7).alias("n")), "n").collect()
    )
    assert (bins[0].bin_start, bins[-1].bin_end) == (6.5, 7.5)
    assert [(row.bin, row.n_articles) for row in bins if row.n_articles] == [(25, 3)]
