"""Top-N, pagination and latest-row selection for groups and tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, xxhash64

from snapmart.functions.columns import ColumnOrName
from snapmart.functions.dates import utc_day
from snapmart.operators.ordered import with_row_number

# Up to this limit, Spark applies the window group limit both before and after the shuffle.
GROUP_LIMIT_THRESHOLD = 1000


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows per group, numbered from 1. Empty ``keys`` means one group.

    No task has to process a whole group: each input partition emits only its own top rows.
    """
    if limit > GROUP_LIMIT_THRESHOLD:
        return with_row_number(df, keys, order, output_col).filter(
            col(output_col) <= limit
        )
    if keys:
        # A leading hash lets the sort resolve most comparisons on a single number.
        window = Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order)
    else:
        df = df.orderBy(*order).limit(limit)
        window = Window.orderBy(*order)
    numbered = df.withColumn(output_col, row_number().over(window)).filter(
        col(output_col) <= limit
    )
    return numbered.withColumn(output_col, col(output_col).cast("long"))


def get_page(
    df: DataFrame, order: Sequence[ColumnOrName], per_page: int, page: int
) -> DataFrame:
    """Return one page of the sorted table, with each row's ``position`` in the whole table."""
    if per_page < 1 or page < 1:
        raise ValueError("page and per_page count from 1")
    return top_n_per_group(df, [], order, page * per_page).filter(
        col("position") > (page - 1) * per_page
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key in ascending ``order``, where null sorts first and NaN last."""
    return top_n_per_group(df, keys, [desc(name) for name in order], 1, "_place").drop(
        "_place"
    )


def latest_per_day(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    tiebreak_cols: Sequence[str] | None = None,
    date_col: str = "full_date",
) -> DataFrame:
    """Return the latest row per key and UTC date of ``timestamp_col``, with that date in ``date_col``.

    Ties are broken by ``tiebreak_cols``, which defaults to all other columns. An existing
    ``date_col`` is reused as is, so that filters on it still prune partitions.
    """
    if tiebreak_cols is None:
        tiebreak_cols = [
            name for name in df.columns if name not in (*keys, timestamp_col, date_col)
        ]
    with_date = (
        df
        if date_col in df.columns
        else df.withColumn(date_col, utc_day(timestamp_col))
    )
    return latest_per_key(with_date, [*keys, date_col], [timestamp_col, *tiebreak_cols])


def latest_date(df: DataFrame, date_col: str = "full_date") -> DataFrame:
    """Return a single row with the latest date, which is null for an empty table."""
    return df.agg(F.max(date_col).alias(date_col))


def latest_date_rows(df: DataFrame, date_col: str = "full_date") -> DataFrame:
    """Return the rows for the latest date. If partitioned by date, only that partition is read."""
    return df.filter(col(date_col) == latest_date(df, date_col).scalar())
