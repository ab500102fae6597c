"""Helpers for comparing a job's output with its reference SQL query."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in an in-process DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(conn.sql(sql))


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _to_tuples(run_sql(sql, data_dir))


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types, column order and rows match the query, ignoring row order."""
    expected = run_sql(sql, data_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual_df.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(_to_tuples(actual_df.toArrow()), _to_tuples(expected))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that two multisets of rows are equal, with a small tolerance for floats only."""
    actual, expected = sorted(actual, key=_row_sort_key), sorted(
        expected, key=_row_sort_key
    )
    mismatches = [
        pair for pair in zip(actual, expected) if not all(map(_values_equal, *pair))
    ]
    assert not mismatches[:3]
    assert len(actual) == len(expected)


def assert_rows(actual_df: DataFrame, expected: Iterable[tuple] | DataFrame) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    expected_rows = (
        expected.collect() if isinstance(expected, DataFrame) else list(expected)
    )
    assert all(len(row) == len(actual_df.columns) for row in expected_rows)
    assert_same_rows(
        map(_normalize_value, actual_df.collect()), map(_normalize_value, expected_rows)
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _normalize_value(value: object) -> object:
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key that orders nulls first and compares floats last, as they are inexact."""
    return sorted(
        map(_nulls_first_key, row),
        key=lambda field_key: isinstance(field_key[-1], float),
    )


def _nulls_first_key(value: object) -> tuple:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return (1, tuple(map(_nulls_first_key, value)))
    return (0,) if value is None else (1, value)


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
