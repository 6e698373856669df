"""Intraday price summaries, computed as aggregations to avoid task skew from hot coin ids."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    inline,
    lit,
    min_by,
    row_number,
    struct,
    trunc,
)

from snapmart.functions.columns import ColumnOrName
from snapmart.functions.dates import utc_day, utc_hour
from snapmart.functions.numbers import is_positive
from snapmart.models.star import drop_null_coin_ids


def filter_valid_quotes(snapshots: DataFrame) -> DataFrame:
    """Select coin id, timestamp and price from snapshots with a non-null id and a valid price."""
    valid_quotes = drop_null_coin_ids(snapshots).filter(is_positive("price_usd"))
    return valid_quotes.select("coin_id", "fetched_at", "price_usd")


def price_points(snapshots: DataFrame) -> DataFrame:
    """Return deduplicated valid quotes. A coin's points are compared by timestamp, then price."""
    return filter_valid_quotes(snapshots).distinct()


def _price_point() -> Column:
    return struct("fetched_at", "price_usd")


def _aggregate_ohlc(points: DataFrame, *group_keys: ColumnOrName) -> DataFrame:
    return points.groupBy(*group_keys).agg(
        F.min(_price_point()).alias("first"),
        F.max("price_usd").alias("high_price"),
        F.min("price_usd").alias("low_price"),
        F.max(_price_point()).alias("last"),
        count("*").alias("point_count"),
    )


def _format_candles(ohlc: DataFrame) -> DataFrame:
    price_cols = {"first": col("first.price_usd"), "last": col("last.price_usd")}
    return ohlc.withColumns(price_cols).withColumnsRenamed(
        {"first": "open_price", "last": "close_price"}
    )


def hourly_candles(snapshots: DataFrame) -> DataFrame:
    """Compute open, high, low and close (OHLC) prices per coin and UTC hour."""
    return hourly_candles_from_points(price_points(snapshots))


def hourly_candles_from_points(points: DataFrame) -> DataFrame:
    """Compute :func:`hourly_candles` from precomputed :func:`price_points`."""
    hour = utc_hour("fetched_at")
    # A leading hash key lets the sort resolve most comparisons with a single integer.
    group_keys = (
        F.hash("coin_id", hour).alias("_code"),
        "coin_id",
        hour.alias("hour_start"),
    )
    return _format_candles(_aggregate_ohlc(points, *group_keys)).drop("_code")


def price_candles(snapshots: DataFrame) -> DataFrame:
    """Compute OHLC candles per coin by day, week (starting Monday) and month.

    Weekly and monthly candles are rolled up from daily candles, so price points are aggregated
    once and the daily rows are shuffled once for all three grains.
    """
    daily = _aggregate_ohlc(
        price_points(snapshots), "coin_id", utc_day("fetched_at").alias("day")
    )
    period_starts = {
        "day": col("day"),
        "week": trunc("day", "week"),
        "month": trunc("day", "month"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    rolled_up = (
        daily.repartition("coin_id")
        .select("*", inline(array(periods)))
        .groupBy("coin_id", "grain", "period_start")
        .agg(
            F.min("first").alias("first"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max("last").alias("last"),
            F.sum("point_count").alias("point_count"),
        )
    )
    return _format_candles(rolled_up)


def downsample_prices(snapshots: DataFrame) -> DataFrame:
    """Downsample to the first, last, lowest and highest point per coin and day for line charts."""
    ohlc_points = array(
        F.min(_price_point()),
        F.max(_price_point()),
        min_by(_price_point(), struct("price_usd", "fetched_at")),
        min_by(_price_point(), struct(-col("price_usd"), "fetched_at")),
    )
    daily_groups = filter_valid_quotes(snapshots).groupBy(
        "coin_id", utc_day("fetched_at")
    )
    downsampled = daily_groups.agg(array_distinct(ohlc_points).alias("kept")).select(
        "coin_id", inline("kept")
    )
    coin_window = Window.partitionBy("coin_id").orderBy("fetched_at", "price_usd")
    position = row_number().over(coin_window).cast("long")
    return downsampled.select(
        "coin_id", position.alias("position"), "fetched_at", "price_usd"
    )
