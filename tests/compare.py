"""Compare Spark results with DuckDB's over the same Parquet tables."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = ("site_hits", "hit_feed", "legacy_hits", "tv_schedule", "schedule_lines")

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [value for value in row if isinstance(value, float)]


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert a DataFrame or a list of rows to plain tuples in a deterministic order."""
    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(_normalize_value, collected_rows), key=_sort_key)


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> int:
    """Check column names, scalar types and rows against ``sql``; return the row count."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        for (name, actual_type), expected_type in zip(actual.dtypes, expected.types):
            if expected_type.id != "list":
                assert actual_type == _SPARK_TYPES.get(
                    expected_type.id, expected_type.id
                ), f"type of {name}"
        rows = expected.fetchall()
    assert_same_rows(actual, rows)
    return len(rows)
