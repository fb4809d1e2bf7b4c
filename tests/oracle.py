"""Helpers for running reference SQL queries in DuckDB and comparing rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starmart.plain_sql import render_sql

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(
    query_name: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a reference query and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.execute(render_sql(query_name))
        columns = [(column[0], str(column[1])) for column in result.description]
        return [
            (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in columns
        ], result.fetchall()


def sql_records(query_name: str, data_dir: str) -> list[dict]:
    """Run a reference query and return its rows as dictionaries."""
    columns, rows = run_sql(query_name, data_dir)
    return [dict(zip((column for column, _ in columns), row)) for row in rows]


def assert_matches_sql(
    actual: DataFrame, query_name: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that the DataFrame matches the reference query's column names, types and rows."""
    columns, rows = run_sql(query_name, data_dir)
    assert actual.dtypes == columns, f"{actual.dtypes} != {columns}"
    assert_same_rows(actual, rows, ordered)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    ordered: bool = False,
) -> None:
    """Assert that the rows match, including duplicates. Floats are compared with a tolerance."""
    actual_rows = _rows(actual, ordered)
    expected_rows = _rows(expected, ordered)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _rows(rows: DataFrame | Iterable[Sequence], ordered: bool) -> list[tuple]:
    rows = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    return rows if ordered else sorted(rows, key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
