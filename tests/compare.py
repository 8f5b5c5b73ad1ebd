"""Helpers for comparing a Spark result with a DuckDB query over the same export."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(export_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each exported table registered as a view."""
    connection = duckdb.connect()
    for path in Path(export_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows are not {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, export_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    with connect(export_dir) as connection:
        cursor = connection.execute(sql)
        duckdb_dtypes = [
            (name, str(dtype).lower()) for name, dtype, *_ in cursor.description
        ]
        expected_dtypes = [
            (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in duckdb_dtypes
        ]
        assert df.dtypes == expected_dtypes, f"{df.dtypes} are not {expected_dtypes}"
        assert_same_rows(df.collect(), cursor.fetchall())
