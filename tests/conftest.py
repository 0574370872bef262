import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from newsloom.queries.catalog import all_queries
from newsloom.session import build_local_session
from newsloom.sources.folder import JobFolder
from tests.awkward import write_edge_case_tables, write_truncated_tables

# Lower the size thresholds so that small tables exercise the code paths meant for large ones.
LOW_LIMIT_OVERRIDES = {
    "bundles.PIECE_ROWS": 150,
    "cell_tree.FAN_OUT": 4,
    "components.EDGES_PER_TASK": 50,
    "density.CELL_POINTS_PER_ROOT": 2,
    "embeddings.MAX_BROADCAST_WORDS": 200,
    "least_squares.RATINGS_PER_PART": 400,
    "least_squares.PARTS_PER_SUM": 3,
    "lexicon.MAX_INLINE_WORDS": 5,
    "neighbours.TRIAL_QUERIES": 150,
    "partitioning.MAX_BROADCAST_ROWS": 2,
    "partitioning.HOT_KEY_ROWS": 60,
    "partitioning.HOT_KEY_SAMPLE": 1.0,
    "partitioning.RUN_ROWS": 4,
    "passes.FAN_IN": 2,
    "ranking.STRETCH_LENGTH": 32,
    "sampling.HISTOGRAM_BITS": 2,
    "silhouette.BLOCK_POINTS": 35,
    "silhouette.PIECE_POINTS": 15,
    "tiles.TILE_ROWS": 70,
}


@pytest.fixture(scope="session")
def spark():
    return build_local_session(settings={"spark.master": "local[*]"})


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory):
    target_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(small_dir, target_dir)
    return str(target_dir)


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory):
    target_dir = tmp_path_factory.mktemp("empty")
    write_truncated_tables(small_dir, target_dir, 0)
    return str(target_dir)


@pytest.fixture
def folder(spark, tmp_path):
    return JobFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def query_folder(folder, monkeypatch):
    """Redirect the models and reports that queries write to this test's folder, and return it."""
    monkeypatch.setattr(JobFolder, "fresh", lambda spark, job: folder)
    return folder


@contextmanager
def lowered_limits():
    with pytest.MonkeyPatch.context() as patch:
        for name, value in LOW_LIMIT_OVERRIDES.items():
            patch.setattr(f"newsloom.operators.{name}", value)
        yield


@pytest.fixture
def low_limits():
    with lowered_limits():
        yield


def run_selected_queries(request, spark, data_dir):
    """Run the queries for all selected tests that use the calling fixture in a thread pool.

    Each test's ``name`` parameter identifies its query. Returns a function that takes a query name
    and returns its result or re-raises its exception.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    queries = {
        name: all_queries()[name]
        for name in (test.callspec.params["name"] for test in tests)
    }

    def run_query(query):
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(run_query, query) for name, query in queries.items()
        }
    return lambda name: futures[name].result()


@pytest.fixture(scope="session")
def on_site_tables(request, spark, data_dir):
    return run_selected_queries(request, spark, data_dir)


@pytest.fixture(scope="session")
def on_awkward_tables(request, spark, awkward_dir):
    with lowered_limits():
        return run_selected_queries(request, spark, awkward_dir)


@pytest.fixture(scope="session")
def on_empty_tables(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)
