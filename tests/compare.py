"""Helpers for order-insensitive table comparison and for running the reference SQL."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime, timezone

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from snapmart import sqltext
from snapmart.sources.inputs import INPUT_SCHEMAS

Rows = DataFrame | pa.Table | Iterable[tuple]


def run_reference_sql(statement: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run a statement in DuckDB over the input tables in ``data_dir``, with optional overrides."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            if name in overrides:
                connection.register(name, overrides[name])
            else:
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def reference_result(query_name: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Return the result of the named reference SQL query."""
    return run_reference_sql(sqltext.statement(query_name), data_dir, **overrides)


def _to_naive_utc(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def collect_rows(table: Rows) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return [tuple(map(_to_naive_utc, row)) for row in table]


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that rounding differences cannot reorder rows."""
    exact = [repr(value) for value in row if not isinstance(value, float)]
    rounded = [
        f"{value + 0.0:.7e}" if isinstance(value, float) else "" for value in row
    ]
    return exact, rounded, repr(row)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-14)
    return left == right and type(left) is type(right)


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match in any order, including duplicates, within a float tolerance."""
    actual_rows, expected_rows = (
        sorted(collect_rows(table), key=_sort_key) for table in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        rows_match = len(left) == len(right) and all(map(_values_equal, left, right))
        assert (
            rows_match
        ), f"got {left}, expected {right} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column order, types and rows all match."""
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} is not {_column_types(expected)}"
    assert_same_rows(actual, expected)


def collect_column(df: DataFrame, column: str, order_by: str | None = None) -> list:
    """Collect a column's values, sorted by ``order_by`` or, by default, by the column itself."""
    return [
        value
        for (value,) in collect_rows(df.orderBy(order_by or column).select(column))
    ]


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.toArrow()
    explain_output = io.StringIO()
    with redirect_stdout(explain_output):
        df.explain()
    return explain_output.getvalue().partition("\n+- == Initial Plan ==")[0]
