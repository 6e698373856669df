"""Numeric expressions with consistent null and NaN handling.

Spark sorts NaN above every number and propagates it through sums. Reports treat it as missing.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    covar_pop,
    format_number,
    greatest,
    isnan,
    least,
    lit,
    log,
    replace,
    stddev_pop,
    try_divide,
    when,
)

from snapmart.functions.columns import ColumnOrName, column


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), column(value))


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return (column(value) > -math.inf) & (column(value) < math.inf)


def is_positive(value: ColumnOrName) -> Column:
    """Return whether the value is finite and positive, as a valid price, market cap or volume must be."""
    return (column(value) > 0) & (column(value) < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), column(value))


def safe_log(value: ColumnOrName) -> Column:
    """Return the natural logarithm of a finite positive value, otherwise null."""
    return when(is_positive(value), log(value))


def clip_symmetric(value: ColumnOrName, bound: float) -> Column:
    """Clip the value to ``[-bound, bound]``, treating null and NaN as 0."""
    filled = coalesce(nan_to_null(value), lit(0.0))
    return greatest(lit(-bound), least(lit(bound), filled))


def desc_nans_last(value: ColumnOrName) -> Column:
    """Return a descending sort expression in which null and NaN tie and sort last."""
    return nan_to_null(value).desc_nulls_last()


def total(value: ColumnOrName) -> Column:
    """Sum a group's values, ignoring null and NaN; return 0 if there are no other values."""
    return coalesce(F.sum(nan_to_null(value)), lit(0.0))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Return whether a group has at least two distinct values. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation of a group's non-null pairs, or null if either column is constant."""
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_multiple_values(x) & has_multiple_values(y), pearson)


def format_usd(amount: ColumnOrName) -> Column:
    """Format an amount as whole dollars with thousands separators, rounding half to even."""
    # Adding 0.0 normalizes negative zero.
    formatted = replace(format_number(column(amount) + 0.0, 0), lit("∞"), lit("inf"))
    return concat(lit("$"), when(isnan(amount), "nan").otherwise(formatted))
