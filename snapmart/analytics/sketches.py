"""Approximate aggregates using fixed-size sketches that can be merged across tasks and days."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    when,
    year,
)

from snapmart.functions.dates import with_snapshot_date
from snapmart.functions.numbers import is_finite
from snapmart.sources.warehouse import Warehouse
from snapmart.tables import DAILY_COIN_SKETCHES

# 2^14 registers: 16 KB per day, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def store_coin_sketches(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Upsert each day's row count and HyperLogLog sketch of coin ids, and return the full table.

    ``snapshots`` must contain complete days, because each day's existing sketch is overwritten.
    """
    # HLL sketches ignore empty strings, so prefix every id to make sure it is counted.
    prefixed_id = concat(lit("#"), "coin_id")
    daily_sketches = (
        with_snapshot_date(snapshots)
        .groupBy("snapshot_date")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(prefixed_id, HLL_LG_CONFIG_K).alias("coins"),
        )
    )
    with_year = daily_sketches.withColumn("year", year("snapshot_date"))
    warehouse.upsert(DAILY_COIN_SKETCHES, with_year, ["snapshot_date"])
    return warehouse.read(DAILY_COIN_SKETCHES)


def estimate_distinct_coins(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the approximate distinct count, ``coins``, for an inclusive date range."""
    daily_sketches = sketches.filter(col("snapshot_date").between(start_date, end_date))
    return daily_sketches.agg(
        hll_sketch_estimate(hll_union_agg("coins", True)).alias("coins")
    )


def estimate_active_coins(
    sketches: DataFrame, lookback_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct coins over each trailing window for every day that has a sketch."""
    age = col("age")
    exploded = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(lookback_days) - 1)))
    )
    unions = {
        n: hll_union_agg(when(age < n, col("coins")), True) for n in lookback_days
    }
    estimates = exploded.groupBy(
        date_add("snapshot_date", age).alias("snapshot_date")
    ).agg(
        F.max(when(age == 0, col("row_count"))).alias("row_count"),
        *(
            hll_sketch_estimate(union).alias(f"coins_{n}d")
            for n, union in unions.items()
        ),
    )
    return estimates.filter(isnotnull("row_count"))


def change_quantiles(snapshots: DataFrame) -> DataFrame:
    """Compute approximate daily quantiles of finite 24-hour price changes across all snapshots."""
    changes = with_snapshot_date(snapshots).filter(is_finite("price_change_24h"))
    estimates = percentile_approx(
        "price_change_24h", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return changes.groupBy("snapshot_date").agg(
        count("*").alias("value_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )
