"""Assertions that compare a DataFrame with expected rows or a DuckDB query result, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from mealspark.sources.inputs import INPUT_SCHEMAS, input_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each available input table registered as a view."""
    connection = duckdb.connect()
    for table_name in INPUT_SCHEMAS:
        path = Path(input_path(data_dir, table_name))
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
    return connection


def _normalize_value(value):
    """Recursively convert rows, structs and lists to tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first, so floating-point error cannot reorder rows."""
    floats = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return repr([float if isinstance(value, float) else value for value in row]), floats


def _values_equal(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b and type(a) is type(b)


def assert_rows_equal(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance for summation order."""
    actual_rows, expected_rows = (
        sorted(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (a, b) for a, b in zip(actual_rows, expected_rows) if not _values_equal(a, b)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; found and expected: {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns and rows match the result of running ``sql`` in DuckDB."""
    expected = connect_duckdb(data_dir).execute(sql)
    assert actual.columns == [column[0] for column in expected.description]
    assert_rows_equal(actual, expected.fetchall())
