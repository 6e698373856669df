"""The daily fact table and its two dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct

from snapmart.functions.dates import with_date_parts, with_snapshot_date
from snapmart.operators.ranking import latest_date, latest_per_day, latest_per_key
from snapmart.schemas import (
    LABEL_COLUMNS,
    MEASURE_COLUMNS,
    RAW_COLUMNS,
    SNAPSHOT_ORDER,
    SNAPSHOT_TIEBREAK,
)

FACT_COLUMNS = ("coin_id", "full_date", *MEASURE_COLUMNS)
DATE_COLUMNS = ("full_date", "year", "month", "day")


def daily_snapshots(snapshots: DataFrame, day: str = "full_date") -> DataFrame:
    """Return the latest snapshot per coin and UTC date: the nine raw columns, plus the date as ``day``.

    The latest row is kept whole, including its nulls. Null ids are grouped as one coin.
    """
    dated = with_snapshot_date(snapshots).select(
        *RAW_COLUMNS, col("snapshot_date").alias(day)
    )
    return latest_per_day(dated, ["coin_id"], "fetched_at", SNAPSHOT_TIEBREAK, day)


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each coin's latest snapshot across all dates."""
    return latest_per_key(snapshots.select(*RAW_COLUMNS), ["coin_id"], SNAPSHOT_ORDER)


def fct_prices(snapshots: DataFrame) -> DataFrame:
    """Build the daily fact table from the five measures of the latest snapshot per coin and day."""
    return daily_snapshots(snapshots).select(*FACT_COLUMNS)


def drop_null_coin_ids(rows: DataFrame) -> DataFrame:
    """Drop rows with a null ``coin_id``."""
    return rows.filter(isnotnull("coin_id"))


def dim_coin(snapshots: DataFrame, latest_only: bool = False) -> DataFrame:
    """Return the distinct (id, name, symbol) rows or, with ``latest_only``, each coin's latest."""
    if latest_only:
        return dim_coin_latest(snapshots).select("coin_id", *LABEL_COLUMNS)
    return snapshots.select("coin_id", *LABEL_COLUMNS).distinct()


def dim_coin_latest(snapshots: DataFrame) -> DataFrame:
    """Return one row per coin with its latest name and symbol, and its first and last seen times."""
    label_ranges = snapshots.groupBy("coin_id", *LABEL_COLUMNS).agg(
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
    )
    return newest_labels(label_ranges)


def newest_labels(sightings: DataFrame) -> DataFrame:
    """Merge rows with the :func:`dim_coin_latest` schema into one row per coin.

    The result does not depend on how the input is ordered or batched.
    """
    coins = sightings.groupBy("coin_id").agg(
        F.min("first_seen_at").alias("first_seen_at"),
        F.max(struct("last_seen_at", *LABEL_COLUMNS)).alias("last"),
    )
    return coins.select(
        "coin_id", "last.coin_name", "last.symbol", "first_seen_at", "last.last_seen_at"
    )


def dim_date(snapshots: DataFrame) -> DataFrame:
    """Build the date dimension from the distinct snapshot dates. Gaps are not filled."""
    dates = with_snapshot_date(snapshots).select(
        col("snapshot_date").alias("full_date")
    )
    return with_date_parts(dates.distinct())


def latest_date_subquery(date_dim: DataFrame) -> Column:
    """Return the latest date in a date dimension as a scalar subquery."""
    return latest_date(date_dim).scalar()
