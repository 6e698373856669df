"""Transformations that compress a series of observations into SCD Type 2 versions.

They use one window partition per key, which suits series of bounded length, such as one row
per day. All steps share one shuffle and one sort. For unbounded series, use the lag and lead
operator in :mod:`snapmart.operators.ordered` instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, isnull, lag, lead, row_number

from snapmart.functions.columns import ColumnOrName


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str = "previous",
) -> DataFrame:
    """Add the lag of ``value_col`` per key, regardless of time gaps, and an ``is_first`` flag."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    return df.withColumns(
        {
            output_col: lag(value_col).over(window),
            "is_first": row_number().over(window) == 1,
        }
    )


def is_version_start(
    value_col: str, previous_col: str = "previous", null_safe: bool = False
) -> Column:
    """Return whether a row from :func:`previous_value` starts a new version. Never null.

    By default, a version starts when the previous value is null or two non-null values differ,
    so a change to null does not start one. With ``null_safe``, null compares like any other value.
    """
    current = col(value_col)
    previous = col(previous_col)
    if null_safe:
        return col("is_first") | ~previous.eqNullSafe(current)
    return coalesce(previous != current, previous.isNull())


def changed_rows(
    df: DataFrame,
    value_col: str,
    previous_col: str = "previous",
    null_safe: bool = False,
) -> DataFrame:
    """Keep the rows for which :func:`is_version_start` is true."""
    return df.filter(is_version_start(value_col, previous_col, null_safe))


def current_flag(valid_to: ColumnOrName) -> Column:
    """Return whether a version is current, meaning it has no ``valid_to``. Never null."""
    return isnull(valid_to)


def validity_intervals(
    changes: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Add ``valid_from``, the exclusive ``valid_to`` and ``is_current`` to version start rows."""
    next_start = lead(order_col).over(Window.partitionBy(*keys).orderBy(order_col))
    versions = changes.withColumns(
        {"valid_from": col(order_col), "valid_to": next_start}
    )
    return versions.withColumn("is_current", current_flag("valid_to"))
