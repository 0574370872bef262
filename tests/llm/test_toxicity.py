"""Tests for the toxicity classifier. The toxic terms are made-up nonsense words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from newsloom.llm.feature_scales import COMMON_FEATURE_SCALE, compute_scales
from newsloom.llm.ftrl import FtrlOptimizer
from newsloom.llm.toxicity import ToxicityModel, fit_toxicity, extract_hashed_features
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    random_text,
    with_clashing_columns,
    words,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_labelled_texts(n, seed):
    """Yield ``n`` (text, label) pairs, about a third of them toxic.

    A toxic text contains either a toxic unigram or an order-sensitive skip-gram of two harmless words.
    """
    rng = random.Random(seed)
    for _ in range(n):
        is_toxic = rng.random() < 1 / 3
        filler = words(rng, 1)[0]
        phrase = rng.choice(
            ["Snarkle!", f"you {filler} turnip"]
            if is_toxic
            else ["", f"turnip {filler} you"]
        )
        yield f"{random_text(rng, 15)} {phrase} {random_text(rng, 15)}", int(is_toxic)


@pytest.fixture
def training(spark, documents):
    texts, labels = zip(*generate_labelled_texts(700, seed=0))
    return documents(texts), spark.createDataFrame(
        list(enumerate(labels)), LABELS_SCHEMA
    )


def test_single_update_matches_ftrl_formula():
    optimizer, (z, n) = FtrlOptimizer(alpha=0.5, beta=1.0, l1=0.1, l2=0.2), np.zeros(
        (2, 3)
    )
    optimizer.learn(z, n, np.array([0, 2]), label=1)
    assert (z.tolist(), n.tolist()) == ([-0.5, 0, -0.5], [0.25, 0, 0.25])
    assert optimizer.weights(z, n).tolist() == pytest.approx([0.4 / 3.2, 0, 0.4 / 3.2])
    assert not FtrlOptimizer(l1=0.5).weights(z, n).any()


def test_extracts_unigrams_bigrams_and_skip_grams_per_text():
    row_indices, _ = extract_hashed_features(pa.array(["a b c d e", "", "A, a"]))
    assert np.bincount(row_indices).tolist() == [1 + 5 + 4 + 3 + 2, 1, 1 + 1 + 1]


def test_model_is_sparse_and_accurate_on_held_out_data(documents, training, any_limits):
    model = fit_toxicity(*training)
    texts, labels = zip(*generate_labelled_texts(300, seed=1))
    predicted = [
        row.predicted
        for row in model.score(documents(texts)).orderBy("doc_id").collect()
    ]
    assert np.mean(np.equal(predicted, labels)) >= 0.98
    assert len(model.weights) < 100


def test_discriminative_features_get_larger_scales():
    balanced, singleton, rare_toxic, frequent_toxic, clean_only = compute_scales(
        np.array([[450, 0, 0, 0, 300], [50, 1, 5, 50, 0]]), (900, 100)
    )
    assert (
        singleton == 0
        and balanced == COMMON_FEATURE_SCALE < rare_toxic < frequent_toxic
        and clean_only > balanced
    )


def test_learns_rare_toxic_terms_from_long_texts(spark, documents):
    rng = random.Random(2)
    vocabulary = words(rng, 500)
    toxic_terms = [f"snarkle{i}" for i in range(40)]

    def generate_text(label):
        return " ".join(
            rng.choices(vocabulary, k=150) + rng.sample(toxic_terms, 3 * label)
        )

    labels = [int(i % 8 == 0) for i in range(800)]
    model = fit_toxicity(
        documents(map(generate_text, labels)),
        spark.createDataFrame(list(enumerate(labels)), LABELS_SCHEMA),
    )
    predicted = [
        row.predicted
        for row in model.score(documents(map(generate_text, labels)))
        .orderBy("doc_id")
        .collect()
    ]
    assert np.mean(np.equal(predicted, labels)) >= 0.99


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_data_gives_constant_prediction(spark, documents, label):
    docs_df = documents([random_text(random.Random(i), 10) for i in range(30)])
    model = fit_toxicity(
        docs_df, spark.createDataFrame([(i, label) for i in range(30)], LABELS_SCHEMA)
    )
    assert [
        row.predicted
        for row in model.score(docs_df)
        .select("score", "predicted")
        .distinct()
        .collect()
    ] == [label]


def test_saved_model_matches_refit_on_duplicated_repartitioned_input(training, folder):
    docs_df, labels_df = training
    fit_toxicity(docs_df, labels_df, max_examples=300).save(folder)
    loaded = ToxicityModel.load(folder)
    refitted = fit_toxicity(
        docs_df.union(docs_df).repartition(5), labels_df, max_examples=300
    )
    assert loaded.features.tolist() == refitted.features.tolist()
    assert loaded.weights.tolist() == refitted.weights.tolist()


def test_handles_edge_case_rows(spark, documents, training):
    docs_df, labels_df = training
    edge_case_labels_df = spark.createDataFrame(
        [(None, 1), (1000, None), (1001, 7), (1002, 0), (1002, 0)], LABELS_SCHEMA
    )
    edge_case_docs_df = documents([(None, "x"), (1000, "y"), (1001, "z"), (1002, None)])
    model = fit_toxicity(
        with_clashing_columns(docs_df.union(edge_case_docs_df)),
        labels_df.union(edge_case_labels_df),
    )
    rows = model.score(
        with_clashing_columns(
            documents([*EDGE_CASE_TEXTS, "calm " * 400_000 + "snarkle"])
        )
    ).collect()
    assert [row.predicted for row in rows] == [0] * len(EDGE_CASE_TEXTS) + [1]
    assert 0 < rows[0].score == rows[1].score
    assert_clashing_columns_preserved(rows)


def test_handles_empty_input(spark, documents):
    model = fit_toxicity(documents([]), spark.createDataFrame([], LABELS_SCHEMA))
    assert model.score(documents([])).collect() == []
    assert model.score(documents(["anything"])).first().score == pytest.approx(
        0.05, abs=0.005
    )
