"""Live dashboard tables. Results are independent of batch boundaries, ordering and replays."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, isnotnull, struct, year
from pyspark.sql.streaming import StreamingQuery

from snapmart.analytics.candles import (
    hourly_candles,
    hourly_candles_from_points,
    price_points,
)
from snapmart.functions.columns import null_safe_isin
from snapmart.functions.dates import HOUR, time_bucket, utc_day, with_snapshot_date
from snapmart.functions.numbers import total
from snapmart.models.star import daily_snapshots, drop_null_coin_ids
from snapmart.operators.joins import having
from snapmart.schemas import SNAPSHOT_ORDER
from snapmart.sources.warehouse import LOAD_ID
from snapmart.streaming.batches import Batch, Sink
from snapmart.tables import (
    HOURLY_CANDLES,
    LATEST_QUOTES,
    MARKET_CONTRIBUTIONS,
    MARKET_TOTALS,
    PRICE_POINTS,
)

_CANDLE_KEY = ("coin_id", "hour_start")


def stream_latest_quotes(snapshots: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain the latest snapshot for each coin. The state store holds one row per coin."""
    latest_quote = F.max(struct(*SNAPSHOT_ORDER)).alias("quote")
    quotes = (
        drop_null_coin_ids(snapshots)
        .groupBy("coin_id")
        .agg(latest_quote)
        .select("coin_id", "quote.*")
    )

    def upsert_batch(batch: Batch) -> None:
        batch.warehouse.upsert(LATEST_QUOTES, batch.rows, ["coin_id"])

    return sink.start(quotes, upsert_batch, mode="update")


def update_market_totals(batch: Batch) -> None:
    """Merge a batch into the daily per-coin contributions and recompute totals for its dates."""
    warehouse = batch.warehouse
    warehouse.fold_in(
        MARKET_CONTRIBUTIONS, batch.rows, ["coin_id", "full_date"], daily_snapshots
    )
    batch_dates = (
        day for (day,) in batch.rows.select(utc_day("fetched_at")).distinct().collect()
    )
    contributions = warehouse.read(MARKET_CONTRIBUTIONS).filter(
        null_safe_isin("full_date", batch_dates)
    )
    totals = contributions.groupBy(col("full_date").alias("snapshot_date")).agg(
        count("*").alias("coin_count"),
        total("market_cap").alias("total_market_cap"),
        total("volume_24h").alias("total_volume"),
    )
    totals_with_year = totals.withColumn("year", year("snapshot_date"))
    warehouse.upsert(MARKET_TOTALS, totals_with_year, ["snapshot_date"])


def stream_market_totals(snapshots: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain daily market cap and volume totals from each coin's latest snapshot of the day."""
    return sink.start(snapshots, update_market_totals)


def _read_existing_points(
    batch: Batch, batch_points: DataFrame
) -> tuple[DataFrame, list[date]]:
    """Return other loads' points in the hours of ``batch_points``, and their candidate dates."""
    warehouse = batch.warehouse
    other_partitions = warehouse.read_partitions(PRICE_POINTS).filter(
        col(LOAD_ID) != batch.load_id
    )
    existing_dates = (
        day for (day,) in other_partitions.select("snapshot_date").collect()
    )
    affected_hours = batch_points.filter(
        null_safe_isin("snapshot_date", existing_dates)
    ).select("snapshot_date", "hour")
    dates, hours = (
        affected_hours.distinct().agg(*map(collect_set, affected_hours.columns)).first()
    )
    hour_filter = expr(f"hour IN ({', '.join(map(str, hours)) or 'NULL'})")
    other_points = warehouse.read_beside(PRICE_POINTS, batch.load_id)
    existing_points = other_points.filter(
        null_safe_isin("snapshot_date", dates) & hour_filter
    )
    return existing_points, [] if existing_points.isEmpty() else dates


def update_hourly_candles(batch: Batch) -> None:
    """Append a batch's price points and recompute the affected candles from all their points.

    Points are persisted because they are needed to distinguish replays from new quotes. For a new
    date, or if all the batch's hours are new, there are no existing points or candles to reconcile.
    """
    warehouse = batch.warehouse
    hour_bucket = time_bucket("fetched_at", HOUR).alias("hour")
    new_points = with_snapshot_date(price_points(batch.rows).select("*", hour_bucket))
    warehouse.append(PRICE_POINTS, new_points, batch.load_id)
    batch_points = warehouse.read_load(PRICE_POINTS, batch.load_id).filter(
        isnotnull("snapshot_date")
    )
    existing_points, overlapping_dates = _read_existing_points(batch, batch_points)
    is_overlapping = null_safe_isin("snapshot_date", overlapping_dates)
    candles = hourly_candles_from_points(batch_points.filter(~is_overlapping))
    if overlapping_dates:
        overlapping_points = batch_points.filter(is_overlapping)
        merged_points = overlapping_points.unionByName(
            having(existing_points, overlapping_points, ["coin_id", "hour"])
        )
        candles = candles.unionByName(hourly_candles(merged_points))
    candles_with_date = candles.withColumn("snapshot_date", utc_day("hour_start"))
    warehouse.upsert(HOURLY_CANDLES, candles_with_date, _CANDLE_KEY)


def stream_hourly_candles(snapshots: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain hourly OHLC candles for each coin, including the current, incomplete hour."""
    return sink.start(snapshots, update_hourly_candles, appends_to=[PRICE_POINTS])
