"""Window functions for large or skewed groups that do not fit in one task.

``Window.partitionBy(keys)`` sorts each group in a single task. That is fine for one coin's
daily rows, but not for all coins on one day or all snapshots of a heavily polled coin. These
operators range-partition the rows by group and sort keys into slices of about equal size,
compute within each slice, and carry one summary row across each slice boundary. The results
are identical to those of a plain window.

Spark resamples the range boundaries each time a plan runs, so the slices are materialized
once and reused by every later step. Calling an operator therefore triggers a job.
Null group keys are treated like any other value.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from snapmart.functions.columns import ColumnOrName
from snapmart.operators.joins import broadcast_if_small, lookup_join
from snapmart.session import materialize_with_metric

COPY_NUMBER_COLUMN = "_copy"
_SLICE_COLUMN = "_slice"
_ROW_COLUMN = "_row"


def _add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


# For each running aggregate: the aggregate function, and how to merge two partial results.
_RUNNING_AGGREGATES = {
    "sum": (F.sum, _add),
    "max": (F.max, greatest),
    "min": (F.min, least),
}


def with_copy_number(stored: DataFrame) -> DataFrame:
    """Add :data:`COPY_NUMBER_COLUMN`, a tiebreaker that lets duplicate rows span several slices.

    Apply it to rows read from storage, before any shuffle, so that the numbers are
    deterministic across task retries.
    """
    return stored.withColumn(COPY_NUMBER_COLUMN, monotonically_increasing_id())


def _partition_into_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized slices, and the same rows repartitioned to one slice per task.

    A window would otherwise hash-partition the slices and assign several to the same task.
    """
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    id_columns = {
        _SLICE_COLUMN: spark_partition_id(),
        _ROW_COLUMN: monotonically_increasing_id(),
    }
    rows, last_slice = materialize_with_metric(
        sorted_df.withColumns(id_columns), F.max(_SLICE_COLUMN)
    )
    return rows, rows.repartitionById((last_slice or 0) + 1, _SLICE_COLUMN)


def _within_slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(_ROW_COLUMN)


def _across_slices_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return _across_slices_window(keys).rowsBetween(Window.unboundedPreceding, -1)


def _join_boundary_values(
    df: DataFrame, boundary_values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to the values carried over from other slices of its group.

    Only a slice's first and last groups can span other slices, so the broadcast
    holds at most two rows per slice, regardless of the number of groups.
    """
    value_cols = [
        name for name in boundary_values.columns if name not in (*keys, _SLICE_COLUMN)
    ]
    non_null_values = boundary_values.filter(
        array_contains(array(*map(isnotnull, value_cols)), True)
    )
    return lookup_join(df, broadcast(non_null_values), [*keys, _SLICE_COLUMN])


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    output_col: str = "position",
    size: str | None = None,
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number``. Empty ``keys`` means a single group.

    If ``size`` is given, a column of that name holds the group's row count. Every group needs an
    offset, so this suits low-cardinality keys, such as dates. Otherwise, use
    :func:`with_skew_aware_row_number`.
    """
    rows, _ = _partition_into_slices(df, keys, order)
    slice_stats = rows.groupBy(*keys, _SLICE_COLUMN).agg(
        count("*").alias("_rows"), F.min(_ROW_COLUMN).alias(_ROW_COLUMN)
    )
    rows_before = coalesce(F.sum("_rows").over(_preceding_slices_window(keys)), lit(0))
    output_exprs = [(rows_before + 1 - col(_ROW_COLUMN)).alias(output_col)]
    if size:
        output_exprs.append(F.sum("_rows").over(Window.partitionBy(*keys)).alias(size))
    offsets = broadcast_if_small(
        slice_stats.select(*keys, _SLICE_COLUMN, *output_exprs)
    )
    joined = lookup_join(rows, offsets, [*keys, _SLICE_COLUMN], "inner")
    return joined.withColumn(output_col, col(output_col) + col(_ROW_COLUMN)).drop(
        _SLICE_COLUMN, _ROW_COLUMN
    )


def with_skew_aware_row_number(
    stored: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    output_col: str = "position",
) -> DataFrame:
    """Number rows like :func:`with_row_number`, for any number of groups, shuffling each row once.

    Groups of up to half the average partition size use a plain window; only larger ones are sliced.
    Their count is less than twice the number of shuffle partitions, which bounds the broadcasts.
    """
    num_partitions = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_sizes, (total_rows, max_group_size) = materialize_with_metric(
        stored.groupBy(*keys).agg(count("*").alias("_rows")),
        array(F.sum("_rows"), F.max("_rows")),
    )
    skew_threshold = (total_rows or 0) / (2 * num_partitions)
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")
    )
    if (max_group_size or 0) <= skew_threshold:
        return stored.withColumn(output_col, row_number)
    skewed_keys = broadcast(
        group_sizes.filter(col("_rows") > skew_threshold).select(*keys)
    )
    regular_rows = lookup_join(stored, skewed_keys, keys, "left_anti").withColumn(
        output_col, row_number
    )
    skewed_rows = with_row_number(
        lookup_join(stored, skewed_keys, keys, "left_semi"), keys, order, output_col
    )
    return regular_rows.unionByName(skewed_rows)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    inclusive: bool = True,
    **columns: tuple[Literal["sum", "max", "min"], ColumnOrName],
) -> DataFrame:
    """Add running aggregates per group, including the current row if ``inclusive``.

    Each keyword names a new column, as in ``peak=("max", "price")``. Nulls are ignored.
    """
    rows, by_slice = _partition_into_slices(df, keys, order)
    running_window = _within_slice_window(keys).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    slice_aggs = []
    carry_exprs = {}
    local_exprs = {}
    output_exprs = {}
    for name, (agg_name, value) in columns.items():
        agg_fn, merge_fn = _RUNNING_AGGREGATES[agg_name]
        carry_col = f"_carried_{name}"
        slice_aggs.append(agg_fn(value).alias(carry_col))
        carry_exprs[carry_col] = agg_fn(carry_col).over(_preceding_slices_window(keys))
        local_exprs[name] = agg_fn(value).over(running_window)
        output_exprs[name] = merge_fn(col(carry_col), col(name))
    boundary_values = (
        rows.groupBy(*keys, _SLICE_COLUMN).agg(*slice_aggs).withColumns(carry_exprs)
    )
    joined = _join_boundary_values(
        by_slice.withColumns(local_exprs), boundary_values, keys
    )
    return joined.withColumns(output_exprs).drop(
        _SLICE_COLUMN, _ROW_COLUMN, *carry_exprs
    )


def with_lag_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    value_col: str,
    before: str | None = None,
    after: str | None = None,
) -> DataFrame:
    """Add the previous row's ``value_col`` as ``before`` and the next row's as ``after``.

    As with ``lag`` and ``lead``, the result is null at group boundaries.
    """
    rows, by_slice = _partition_into_slices(df, keys, order)
    slice_aggs = []
    carry_exprs = {}
    local_exprs = {}
    output_exprs = {}
    for name, offset_fn, boundary_fn in ((before, lag, max_by), (after, lead, min_by)):
        if name is None:
            continue
        carry_col = f"_carried_{name}"
        slice_aggs.append(boundary_fn(value_col, _ROW_COLUMN).alias(carry_col))
        carry_exprs[carry_col] = offset_fn(carry_col).over(_across_slices_window(keys))
        # The struct distinguishes a null value from the absence of an adjacent row in this slice.
        local_exprs[name] = offset_fn(struct(value_col)).over(
            _within_slice_window(keys)
        )
        output_exprs[name] = when(isnull(name), col(carry_col)).otherwise(
            col(name)[value_col]
        )
    boundary_values = (
        rows.groupBy(*keys, _SLICE_COLUMN).agg(*slice_aggs).withColumns(carry_exprs)
    )
    joined = _join_boundary_values(
        by_slice.withColumns(local_exprs), boundary_values, keys
    )
    return joined.withColumns(output_exprs).drop(
        _SLICE_COLUMN, _ROW_COLUMN, *carry_exprs
    )
