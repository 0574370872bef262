import math

import numpy as np
import pytest

from newsloom.llm.kd_tree import KdTree
from newsloom.llm.projected_search import Projection, chi_square_quantile
from newsloom.llm.vector_search import nearest_neighbours, recall
from tests.llm.samples import with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        )


def search(spark, vectors, **options):
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    return nearest_neighbours(df.filter("vec_id % 20 = 0"), df, **options)


def test_chi_square_quantiles_match_reference_values():
    actual = [chi_square_quantile(*case) for case in ((0.95, 2), (0.95, 8), (0.99, 16))]
    assert actual == pytest.approx([5.991, 15.507, 32.0], abs=1e-3)


def test_leaf_distance_is_lower_bound_on_point_distance():
    points, queries = np.random.default_rng(0).normal(size=(2, 300, 4))
    tree = KdTree.build(points, depth=4)
    assert set(np.bincount(tree.leaves(points))) == {18, 19}
    assert (
        tree.gaps(queries)[:, tree.leaves(points)]
        <= ((queries[:, None] - points) ** 2).sum(axis=2)
    ).all()


def test_prunes_most_leaves_when_neighbours_are_close():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(200, 32)).repeat(30, axis=0) + 0.05 * rng.normal(
        size=(6000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    projection = Projection.draw(32, 1.0, 8, 0.95, seed=0)
    queries = vectors[::100]
    leaf_distances = KdTree.build(projection.of_members(vectors), depth=7).gaps(
        projection.of_queries(queries)
    )
    search_bounds = projection.reach(queries, np.sort(queries @ vectors.T)[:, -21])
    assert (leaf_distances <= search_bounds[:, None]).mean() < 0.1


def test_recall_on_random_vectors(spark, any_limits):
    vectors = np.random.default_rng(2).normal(size=(1500, 24)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours_df = search(spark, vectors)
    exact_pairs = [
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(vectors, range(0, 1500, 20), 20)
    ]
    rows = neighbours_df.collect()
    measured_recall = len(
        {(row.query_id, row.vec_id) for row in rows} & set(exact_pairs)
    ) / len(exact_pairs)
    assert len(rows) == len(exact_pairs) and measured_recall >= 0.95
    assert recall(
        neighbours_df,
        spark.createDataFrame(exact_pairs, "query_id bigint, vec_id bigint"),
    ) == pytest.approx(measured_recall)
    assert all(
        math.isclose(
            row.score, vectors[row.query_id].astype(float) @ vectors[row.vec_id]
        )
        for row in rows
    )


def test_full_confidence_matches_brute_force_with_ties_and_skew(spark, any_limits):
    vectors = np.random.default_rng(3).integers(1, 4, size=(900, 6)) * np.array(
        [1, -1, 1, 1, -1, 1], np.float32
    )
    vectors[::3] = vectors[1]
    neighbours_df = search(spark, vectors, k=7, confidence=1, tree_sample=20)
    assert sorted(map(tuple, neighbours_df.collect())) == list(
        brute_force_top_k(vectors, range(0, 900, 20), 7)
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, [-1.0, 0.0]),
        (2, [5.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    df = with_clashing_columns(
        spark.createDataFrame([*rows, *enumerate(invalid_vectors, 3)], SCHEMA)
    )
    assert sorted(map(tuple, nearest_neighbours(df, df).collect())) == [
        (0, 1, 1, 3.0),
        (0, 2, 2, -1.0),
        (1, 1, 0, 3.0),
        (1, 2, 2, -3.0),
        (2, 1, 0, -1.0),
        (2, 2, 1, -3.0),
    ]


def test_handles_empty_and_single_row_input(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    single_row_df = spark.createDataFrame([(0, [1.0])], SCHEMA)
    for queries_df, candidates_df in (
        (empty_df, empty_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert nearest_neighbours(queries_df, candidates_df).collect() == []
