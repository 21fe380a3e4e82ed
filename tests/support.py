"""Helpers for comparing results and querying the test tables with DuckDB."""

from __future__ import annotations

import contextlib
import datetime
import io
import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardwatch.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def index_by(key_col: str, df: DataFrame, value_col: str | None = None) -> dict:
    """Collect rows (or just `value_col`) into a dict keyed by `key_col`, which must be unique."""
    rows = collect_rows(df)
    indexed = {row[key_col]: row[value_col] if value_col else row for row in rows}
    assert len(indexed) == len(rows)
    return indexed


def get_query_plan(query: DataFrame | StreamingQuery) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        query.explain()
    return buffer.getvalue()


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            _is_close(left[name], right[name]) for name in left
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _row_sort_key(row: dict) -> list[str]:
    exact_values = (
        value for value in row.values() if not isinstance(value, (float, dict))
    )
    return [
        repr(value.timestamp() if isinstance(value, datetime.datetime) else value)
        for value in exact_values
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[dict]
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within a tolerance."""
    expected_rows = (
        collect_rows(expected)
        if isinstance(expected, (DataFrame, pa.Table))
        else expected
    )
    actual_rows = sorted(collect_rows(actual), key=_row_sort_key)
    expected_rows = sorted(expected_rows, key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)
