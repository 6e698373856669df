"""Helpers for columns of any type."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def null_safe_isin(col_name: str, values: Iterable[Any]) -> Column:
    """Build an IN predicate whose values may include null. Supports partition pruning."""
    values = set(values)
    in_values = col(col_name).isin(sorted(values - {None}))
    return in_values | isnull(col_name) if None in values else in_values
