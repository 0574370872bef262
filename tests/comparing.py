"""Helpers for running DuckDB queries and comparing full results, ignoring row order."""

import math

import duckdb
import pyarrow as pa

from newsloom.sources.tables import SCHEMAS, table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect(
        config={"memory_limit": "8GB", "temp_directory": ""}
    ) as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert [_normalize_type(t) for t in actual.schema.types] == [
        _normalize_type(t) for t in expected.schema.types
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return "struct" if pa.types.is_struct(data_type) else str(data_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_indices = [
        i
        for i, data_type in enumerate(table.schema.types)
        if "double" not in _normalize_type(data_type)
    ]
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: repr([row[i] for i in sort_indices]))


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10)
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    return found == wanted
