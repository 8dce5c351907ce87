"""Helpers for comparing a Spark job's result with that of a DuckDB SQL query."""

import math
from pathlib import Path

import duckdb

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
}


def connect(tables_dir):
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_sort_key, value))
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0, 0) if value is None else (1, value)


def same(left, right) -> bool:
    """Check equality, tolerating floating-point summation error and treating NaNs as equal."""
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(same, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert same(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df, query: str, tables_dir) -> None:
    with connect(tables_dir) as connection:
        expected = connection.sql(query)
        types = [_SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert result_df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(result_df.collect(), expected.fetchall())
