"""Tests for neighbour search, k-means and connected components on small datasets with known results."""

import numpy as np
import pyarrow as pa
import pytest

from newsloom.functions.matrices import to_arrow_lists
from newsloom.operators import kmeans
from newsloom.operators.cell_tree import CellTree
from newsloom.operators.components import connected_components
from newsloom.queries.clusters import dbscan_approximate
from newsloom.session import materialize
from tests import guarantees


def create_points_df(spark, matrix, **columns):
    matrix = np.asarray(matrix, dtype=float)
    table = pa.table(
        {
            "article_id": range(len(matrix)),
            "features": to_arrow_lists(matrix),
            **columns,
        }
    )
    return spark.createDataFrame(table)


def make_blobs(n_blobs, blob_size, cluster_std, dimensions=8):
    rng = np.random.default_rng(n_blobs)
    centres = rng.normal(size=(n_blobs, dimensions)) * 2
    noise = rng.normal(0, cluster_std, (n_blobs * blob_size, dimensions))
    return rng.permutation(np.repeat(centres, blob_size, axis=0) + noise)


def test_well_separated_points_probe_few_cells(spark, monkeypatch):
    monkeypatch.setattr("newsloom.operators.cell_tree.FAN_OUT", 5)
    points_df = create_points_df(spark, make_blobs(30, 200, 0.1)).selectExpr(
        "article_id AS id", "0L AS cell", "features"
    )
    tree = CellTree.fit(points_df, cell_points=450)
    assert (
        len(tree.levels) == 2 and tree.members.select("cell").distinct().count() >= 13
    )
    assert tree.visits(points_df.selectExpr("*", "0.5D AS radius")).count() < 1.5 * 6000


def test_kmeans_gives_outliers_their_own_centroids(spark):
    rng = np.random.default_rng(6)
    noise = rng.normal(0, 0.07, (21_000, 100))
    matrix = np.vstack(
        [
            np.repeat(rng.normal(0, 0.07, (7, 100)), 3000, axis=0) + noise,
            np.eye(100)[:8] * 40,
        ]
    )
    model = kmeans.fit_kmeans(materialize(create_points_df(spark, matrix)))
    assert model.inertia <= 1.1 * (noise**2).sum()
    assert (
        guarantees.pairwise_distances(np.eye(100)[:8] * 40, model.matrix)
        .min(axis=1)
        .max()
        < 1e-3
    )


def test_connected_components_on_chain_and_star_graphs(spark, low_limits):
    vertex_ids = np.random.default_rng(2).permutation(3000) - 1000
    expected_components = np.split(vertex_ids, [1500, 2998])
    chain, star, pair = expected_components
    src = np.concatenate([chain[1:], np.full(len(star) - 1, star[0]), pair[:1]])
    dst = np.concatenate([chain[:-1], star[1:], pair[1:]])
    actual = connected_components(
        spark.createDataFrame(pa.table({"a": src, "b": dst}))
    ).toPandas()
    assert {frozenset(ids) for _, ids in actual.groupby("component").id} == set(
        map(frozenset, expected_components)
    )


@pytest.mark.parametrize("n_rare, k", [(0, 1), (2, 3), (6, 4)])
def test_kmeans_separates_rare_points_from_duplicates(spark, monkeypatch, n_rare, k):
    monkeypatch.setattr(kmeans, "SEEDING_SAMPLE", 1)
    points_df = create_points_df(
        spark, np.vstack([np.full((3000, 6), 0.1), np.eye(6)[:n_rare]])
    )
    model = kmeans.fit_kmeans(points_df, k=4, n_starts=1)
    assert {row.cluster for row in model.assign(points_df).collect()} == set(range(k))
