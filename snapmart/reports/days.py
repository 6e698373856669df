"""Report date selection and daily scorecards."""

from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, desc, lit, row_number

from snapmart.functions.dates import day_start, utc_day, with_snapshot_date
from snapmart.functions.numbers import format_usd, total
from snapmart.models.star import daily_snapshots, dim_date
from snapmart.schemas import RAW_COLUMNS

Grain = Literal["daily", "raw"]


def available_dates(snapshots: DataFrame) -> DataFrame:
    """Return the dates with snapshots, numbered from the latest (the default report date)."""
    position = row_number().over(Window.orderBy(desc("full_date"))).cast("long")
    return dim_date(snapshots).select(
        position.alias("position"), col("full_date").alias("snapshot_date")
    )


def at_grain(snapshots: DataFrame, grain: Grain = "daily") -> DataFrame:
    """Return the snapshots at the given grain, with their ``snapshot_date``.

    'daily' keeps the latest snapshot per coin and day. 'raw' keeps every snapshot, so a
    coin that was fetched twice appears twice and is counted twice in totals.
    """
    if grain == "daily":
        return daily_snapshots(snapshots, "snapshot_date")
    if grain == "raw":
        return with_snapshot_date(snapshots).select(*RAW_COLUMNS, "snapshot_date")
    raise ValueError(f"Unknown grain: {grain!r}")


def filter_snapshots_by_day(snapshots: DataFrame, day: date | None = None) -> DataFrame:
    """Filter snapshots to one day (default: latest). The predicate is pushed down to the scan."""
    if "snapshot_date" in snapshots.columns:
        target_date = (
            lit(day) if day else snapshots.agg(F.max("snapshot_date")).scalar()
        )
        predicate = col("snapshot_date") == target_date
    elif day:
        start = day_start(lit(day))
        end = day_start(date_add(lit(day), 1))
        predicate = (col("fetched_at") >= start) & (col("fetched_at") < end)
    else:
        start = snapshots.agg(day_start(utc_day(F.max("fetched_at")))).scalar()
        predicate = col("fetched_at") >= start
    return snapshots.filter(predicate)


def snapshot_on(
    snapshots: DataFrame, day: date | None = None, grain: Grain = "daily"
) -> DataFrame:
    """Return the snapshots for one day (default: latest) at the given grain."""
    return at_grain(filter_snapshots_by_day(snapshots, day), grain)


def total_market_cap(df: DataFrame) -> DataFrame:
    """Compute the row count, total market cap and formatted USD label per ``snapshot_date``."""
    totals = df.groupBy("snapshot_date").agg(
        count("*").alias("coin_count"), total("market_cap").alias("total_market_cap")
    )
    return totals.withColumn("total_label", format_usd("total_market_cap"))


def daily_and_raw_totals(snapshots: DataFrame) -> DataFrame:
    """Return each day's scorecard along with the total market cap over all raw snapshots."""
    raw_totals = total_market_cap(at_grain(snapshots, "raw")).select(
        "snapshot_date", col("total_market_cap").alias("raw_total_market_cap")
    )
    return total_market_cap(at_grain(snapshots)).join(raw_totals, "snapshot_date")
