"""Model jobs, run on a folder of input tables. Each writes a new namespace and reads it back."""

from datetime import datetime, timezone
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from snapmart.ingest.files import split_lines
from snapmart.ingest.raw import append_snapshots
from snapmart.models import star
from snapmart.models.history import HISTORY_COLUMNS
from snapmart.operators.joins import lookup_join
from snapmart.plans import (
    archive,
    end_to_end,
    merge,
    reconcile,
    refresh,
    repair,
    upkeep,
)
from snapmart.sources.chat import OfflineChatModel
from snapmart.sources.inputs import read_input, read_snapshots
from snapmart.sources.replay import (
    split_by_arrival,
    restored_name,
    split_runs_by_arrival,
)
from snapmart.sources.warehouse import Warehouse, estimate_shard_count
from snapmart.tables import (
    DIM_COIN,
    DIM_COIN_HISTORY,
    DIM_COIN_LABELS,
    DIM_DATE,
    FCT_PRICES,
)

# Default cutoff: rows loaded before it form the initial load, and the rest the incremental load.
LAST_REBUILD = datetime(2024, 3, 1, tzinfo=timezone.utc)


def _split_loads_at_cutoff(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    snapshots = read_snapshots(spark, data_dir)
    is_before_cutoff = col("loaded_at") < lit(cutoff)
    return snapshots.filter(is_before_cutoff), snapshots.filter(~is_before_cutoff)


def _create_merge_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.scratch(
        spark, estimate_shard_count(read_snapshots(spark, data_dir))
    )


def build_refreshed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a namespace with all models built from the collected snapshots."""
    warehouse = Warehouse.scratch(spark)
    refresh.refresh_all(warehouse, read_snapshots(spark, data_dir))
    return warehouse


def dim_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every distinct combination of coin id, name and symbol."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace_table(
        DIM_COIN_LABELS, star.dim_coin(read_snapshots(spark, data_dir))
    )
    return warehouse.read(DIM_COIN_LABELS)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the snapshot dates."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace_table(DIM_DATE, star.dim_date(read_snapshots(spark, data_dir)))
    return warehouse.read(DIM_DATE).select(*star.DATE_COLUMNS)


def fct_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with the latest measures per coin and day."""
    warehouse = Warehouse.scratch(spark)
    refresh.rebuild_fact(warehouse, read_snapshots(spark, data_dir))
    return warehouse.read(FCT_PRICES).select(*star.FACT_COLUMNS)


def dim_coin_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, then derive each coin's SCD Type 2 rank history from it."""
    warehouse = Warehouse.scratch(spark)
    refresh.rebuild_fact_and_history(warehouse, read_snapshots(spark, data_dir))
    return warehouse.read(DIM_COIN_HISTORY).select(*HISTORY_COLUMNS)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest day's prices and rank changes as a view over the stored models."""
    return refresh.read_summary(build_refreshed_warehouse(spark, data_dir))


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all models, and report the size and date range of each."""
    return refresh.describe_models(build_refreshed_warehouse(spark, data_dir))


def feed_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill snapshots, ingest the feed, rebuild, generate commentary and return the summary."""
    warehouse = Warehouse.scratch(spark)
    responses = read_input(spark, data_dir, "feed_responses")
    snapshots = read_snapshots(spark, data_dir)
    end_to_end.feed_to_summary(
        warehouse, responses, OfflineChatModel(), backfill=snapshots
    )
    return refresh.read_summary(warehouse)


def fct_prices_upsert(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_REBUILD
) -> DataFrame:
    """Upsert the incremental load into the initial fact table, and add each row's merge action."""
    warehouse, (initial, incremental) = _create_merge_warehouse(
        spark, data_dir
    ), _split_loads_at_cutoff(spark, data_dir, cutoff)
    refresh.rebuild_fact(warehouse, initial)
    actions = merge.merge_fact_with_actions(warehouse, incremental)
    merged = warehouse.read(FCT_PRICES).select(*star.FACT_COLUMNS)
    return lookup_join(merged, actions, merge.FACT_KEY).fillna(
        {"merge_action": "unchanged"}
    )


def rank_history_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_REBUILD
) -> DataFrame:
    """Merge the incremental load into the initial history, and return the changed versions."""
    warehouse, (initial, incremental) = _create_merge_warehouse(
        spark, data_dir
    ), _split_loads_at_cutoff(spark, data_dir, cutoff)
    refresh.rebuild_fact_and_history(warehouse, initial)
    return merge.merge_history(warehouse, incremental)


def dim_coin_latest(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_REBUILD
) -> DataFrame:
    """Upsert the incremental load into the initial coin dimension, keeping one row per coin."""
    warehouse, (initial, incremental) = _create_merge_warehouse(
        spark, data_dir
    ), _split_loads_at_cutoff(spark, data_dir, cutoff)
    warehouse.replace_table(DIM_COIN, star.dim_coin_latest(initial))
    merge.merge_coins(warehouse, incremental)
    return warehouse.read(DIM_COIN)


def stale_models(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_REBUILD
) -> DataFrame:
    """Report where models built from the initial load differ from a rebuild from all loads."""
    warehouse, (initial, _) = Warehouse.scratch(spark), _split_loads_at_cutoff(
        spark, data_dir, cutoff
    )
    refresh.refresh_all(warehouse, initial)
    return reconcile.stale_models(warehouse, read_snapshots(spark, data_dir))


def replace_table(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_REBUILD
) -> DataFrame:
    """Overwrite the initial coin dimension with one rebuilt from all loads."""
    warehouse, (initial, _) = Warehouse.scratch(spark), _split_loads_at_cutoff(
        spark, data_dir, cutoff
    )
    for snapshots in (initial, read_snapshots(spark, data_dir)):
        warehouse.replace_table(DIM_COIN, star.dim_coin_latest(snapshots))
    return warehouse.read(DIM_COIN)


def publish_view(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_REBUILD
) -> DataFrame:
    """Publish the summary over the initial load, and read it after merging the incremental load."""
    warehouse, (initial, incremental) = _create_merge_warehouse(
        spark, data_dir
    ), _split_loads_at_cutoff(spark, data_dir, cutoff)
    refresh.refresh_all(warehouse, initial)
    merge.merge_all(warehouse, incremental)
    return refresh.read_summary(warehouse)


def raw_upkeep(spark: SparkSession, data_dir: str, num_batches: int = 3) -> DataFrame:
    """Load feed runs and files in batches, compacting the raw table, then rebuild the models.

    The table is seeded with the collected snapshots. All input is replayed after the last batch.
    """
    warehouse = Warehouse.scratch(spark)
    responses = read_input(spark, data_dir, "feed_responses")
    files = read_input(spark, data_dir, "landing_files")
    files = files.withColumn("file_name", restored_name("file_name"))
    append_snapshots(
        warehouse, read_snapshots(spark, data_dir), end_to_end.BACKFILL_LOAD_ID
    )
    line_batches = map(split_lines, split_by_arrival(files, "landed_at", num_batches))
    for runs, lines in zip_longest(
        split_runs_by_arrival(responses, num_batches), line_batches
    ):
        upkeep.load_and_compact(warehouse, runs, lines)
    upkeep.load_and_compact(warehouse, responses, split_lines(files))
    refresh.refresh_all(warehouse)
    return upkeep.fact_with_raw_row_counts(warehouse)


def summary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the summary as of the end of each load date, and return the archive."""
    warehouse = Warehouse.scratch(spark)
    archive.backfill_summaries(warehouse, read_snapshots(spark, data_dir))
    return archive.read_editions(warehouse)


def bad_quote_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models from all loads, withdraw bad quotes and return the changed fact rows."""
    warehouse = _create_merge_warehouse(spark, data_dir)
    snapshots = read_snapshots(spark, data_dir)
    refresh.refresh_all(warehouse, snapshots)
    repair.withdraw_quotes(warehouse, snapshots, repair.find_bad_quotes(snapshots))
    return repair.read_repairs(warehouse)
