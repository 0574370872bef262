"""Check that every query with a reference SQL statement returns the same values as that statement."""

from importlib import import_module

import pyarrow as pa
import pytest

from newsloom.queries.catalog import all_queries
from tests.comparing import assert_tables_equal, run_sql

SQL_BY_QUERY = {
    name: statement
    for name, query in all_queries().items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_matches_sql_on_site_tables(on_site_tables, data_dir, name):
    assert_tables_equal(on_site_tables(name), run_sql(SQL_BY_QUERY[name], data_dir))


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_matches_sql_on_edge_cases_and_skewed_keys(
    on_awkward_tables, awkward_dir, name
):
    assert_tables_equal(
        on_awkward_tables(name), run_sql(SQL_BY_QUERY[name], awkward_dir)
    )


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_matches_sql_on_empty_tables(on_empty_tables, empty_dir, name):
    assert_tables_equal(on_empty_tables(name), run_sql(SQL_BY_QUERY[name], empty_dir))


@pytest.mark.parametrize(
    "other",
    [
        {"id": [1, 2], "value": [[0.5], [0.250001]]},
        {"id": [2, 1], "value": [[0.5], [0.25]]},
        {"id": [1, 2], "value": [[0.5], None]},
        {"id": [1], "value": [[0.5]]},
    ],
)
def test_assert_tables_equal_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_tables_equal(
            pa.table({"id": [1, 2], "value": [[0.5], [0.25]]}), pa.table(other)
        )
