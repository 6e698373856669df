"""Streaming queries backfilled from a directory of input tables.

The input is replayed in several chunks, in arrival order. The query stops after each
chunk and resumes from its checkpoint for the next. Each function returns the final table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.streaming import StreamingQuery

from snapmart import tables
from snapmart.models.history import HISTORY_COLUMNS
from snapmart.operators.joins import broadcast_if_small, lookup_join
from snapmart.schemas import RAW_COLUMNS
from snapmart.session import create_scratch_folder
from snapmart.sources.inputs import read_input, read_snapshots
from snapmart.sources.replay import (
    split_by_arrival,
    restore_files,
    restored_name,
    stream_snapshots,
)
from snapmart.sources.warehouse import LOAD_ID, Warehouse, estimate_shard_count
from snapmart.streaming import alerts, live, loading
from snapmart.streaming.batches import Sink

DELIVERIES = 3


def _new_sink(spark: SparkSession, num_shards: int = 1) -> Sink:
    return Sink(
        Warehouse.scratch(spark, num_shards), create_scratch_folder(spark, "progress")
    )


def _backfill(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[DataFrame, Sink], StreamingQuery],
) -> Warehouse:
    snapshots = read_snapshots(spark, data_dir)
    sink = _new_sink(spark, estimate_shard_count(snapshots))
    source_dir = create_scratch_folder(spark, "inbox")
    for chunk in split_by_arrival(snapshots, "loaded_at", DELIVERIES):
        chunk.write.mode("append").parquet(source_dir)
        start_query(stream_snapshots(spark, source_dir), sink).awaitTermination()
    return sink.warehouse


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landing file exactly once and return the raw rows with their source file name."""
    sink = _new_sink(spark)
    landing_dir = create_scratch_folder(spark, "landing")
    landing_files = read_input(spark, data_dir, "landing_files")
    for chunk in split_by_arrival(landing_files, "landed_at", DELIVERIES):
        restore_files(chunk, landing_dir)
        loading.stream_ingest(landing_dir, sink).awaitTermination()
    name_mapping = landing_files.select(
        "file_name", restored_name("file_name").alias("source")
    )
    renamed_files = broadcast_if_small(name_mapping.filter("source != file_name"))
    return lookup_join(
        sink.warehouse.read(tables.RAW), renamed_files, ["source"]
    ).select(
        *RAW_COLUMNS,
        "snapshot_date",
        coalesce("file_name", "source").alias("file_name")
    )


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all models incrementally to match a full rebuild, and return the rank history."""
    warehouse = _backfill(spark, data_dir, loading.incremental_refresh)
    return warehouse.read(tables.DIM_COIN_HISTORY).select(*HISTORY_COLUMNS)


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the latest quote for each coin."""
    return _backfill(spark, data_dir, live.stream_latest_quotes).read(
        tables.LATEST_QUOTES
    )


def stream_market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the daily market cap and volume totals."""
    warehouse = _backfill(spark, data_dir, live.stream_market_totals)
    return warehouse.read(tables.MARKET_TOTALS).drop("year")


def stream_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the hourly OHLC candles."""
    warehouse = _backfill(spark, data_dir, live.stream_hourly_candles)
    return warehouse.read(tables.HOURLY_CANDLES).drop("snapshot_date")


def stream_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a newer snapshot changes a coin's rank."""
    warehouse = _backfill(spark, data_dir, alerts.stream_rank_changes)
    return warehouse.read(tables.RANK_ALERTS).drop("raised_on", LOAD_ID)


def stream_watchlist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per watchlist, coin and day for significant price moves."""
    watchlists = read_input(spark, data_dir, "watchlists")
    start_query = partial(alerts.stream_watchlist_alerts, watchlists=watchlists)
    watchlist_alerts = _backfill(spark, data_dir, start_query).read(
        tables.WATCHLIST_ALERTS
    )
    return watchlist_alerts.select(
        "watchlist_id", "coin_id", "snapshot_date", "first_seen_at", "largest_change"
    )
