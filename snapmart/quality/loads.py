"""Completeness, timeliness and duplicate checks for loaded snapshots."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    isnotnull,
    isnull,
    lead,
    when,
)

from snapmart.analytics.prices import coin_days
from snapmart.functions.dates import HOUR, shift_timestamp, utc_day
from snapmart.functions.numbers import is_positive
from snapmart.models.star import drop_null_coin_ids, latest_date_subquery
from snapmart.schemas import RAW_COLUMNS

# Nearly all snapshots are distinct, so a deduplication task holds almost all its input in memory.
ROWS_PER_TASK = 250_000


def load_audit(snapshots: DataFrame, late_after: timedelta = HOUR) -> DataFrame:
    """Count rows, batches, coins, duplicates, conflicts, late rows and missing values per day.

    Counts are exact. Rows are aggregated by distinct snapshot, then by coin and timestamp, then
    by day. A conflict is a coin with different snapshots at the same timestamp. The input is
    counted first to size the repartition, so memory per task does not grow with the table.
    """
    parallelism = snapshots.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(snapshots.count() / ROWS_PER_TASK))
    is_late = col("loaded_at") > shift_timestamp("fetched_at", late_after)
    flagged = snapshots.select(*RAW_COLUMNS, is_late.alias("is_late"))
    deduplicated = (
        flagged.repartition(num_partitions, "coin_id", "fetched_at")
        .groupBy(*RAW_COLUMNS)
        .agg(count("*").alias("copies"), count_if("is_late").alias("late"))
    )

    def count_invalid_rows(is_valid: Column) -> Column:
        return F.sum(when(is_valid, 0).otherwise(col("copies")))

    metrics = {
        "repeated_rows": F.sum(col("copies") - 1),
        "conflicting_keys": (count("coin_id") > 1).cast("long"),
        "late_rows": F.sum("late"),
        "null_ids": count_invalid_rows(isnotnull("coin_id")),
        "null_ranks": count_invalid_rows(isnotnull("market_cap_rank")),
        "unusable_prices": count_invalid_rows(is_positive("price_usd")),
    }
    key_counts = deduplicated.groupBy("coin_id", "fetched_at").agg(
        F.sum("copies").alias("row_count"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    day = utc_day("fetched_at").alias("snapshot_date")
    counts = key_counts.select(day, "row_count", *metrics)
    # Compute distinct counts separately to avoid holding metric buffers for every distinct value.
    distinct_count_columns = {"batch_count": "fetched_at", "coin_count": "coin_id"}
    for name, column in distinct_count_columns.items():
        values = snapshots.select(day, column).distinct()
        indicators = values.select(
            "snapshot_date", isnotnull(column).cast("long").alias(name)
        )
        counts = counts.unionByName(indicators, allowMissingColumns=True)
    return counts.groupBy("snapshot_date").agg(
        *(
            F.sum(name).alias(name)
            for name in ("row_count", *distinct_count_columns, *metrics)
        )
    )


def coverage_gaps(snapshots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find date ranges in which a coin has no snapshots. Open gaps extend to the latest date."""
    reported = drop_null_coin_ids(snapshots).select(
        "coin_id", utc_day("fetched_at").alias("full_date")
    )
    with_next_date = reported.distinct().withColumn(
        "back_on", lead("full_date").over(coin_days())
    )
    gap_end = coalesce(date_sub("back_on", 1), latest_date_subquery(calendar))
    gaps = with_next_date.withColumn("gap_end", gap_end).select(
        "coin_id",
        date_add("full_date", 1).alias("gap_start"),
        "gap_end",
        datediff("gap_end", "full_date").cast("long").alias("missing_days"),
        isnull("back_on").alias("still_open"),
    )
    return gaps.filter(col("missing_days") > 0)
