"""Helpers for comparing a job's output with its reference SQL run on the same tables."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(
    actual_df: DataFrame, connection: duckdb.DuckDBPyConnection, statement: str
) -> int:
    """Assert that columns, types and rows match the SQL result, ignoring row order. Return the row count."""
    expected = connection.sql(statement)
    expected_types = [
        _SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))

    actual_rows = sorted(map(tuple, actual_df.collect()), key=_non_float_sort_key)
    expected_rows = sorted(expected.fetchall(), key=_non_float_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)
    return len(actual_rows)


def _non_float_sort_key(row: tuple) -> list[tuple]:
    return [(value is None, value) for value in row if not isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
