"""Full refresh of the stored models from raw snapshots.

Each step overwrites its whole table, so an interrupted run is safe to retry.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from snapmart.ingest.raw import get_active_snapshots
from snapmart.models import star
from snapmart.models.history import build_resumable_history
from snapmart.models.summary import SUMMARY_VIEW_SQL
from snapmart.session import run_concurrently
from snapmart.sources.warehouse import Warehouse
from snapmart.tables import (
    DIM_COIN,
    DIM_COIN_HISTORY,
    DIM_DATE,
    FCT_PRICES,
    SUMMARY_VIEW,
)


def rebuild_fact(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Rebuild the fact table."""
    warehouse.replace_table(FCT_PRICES, star.daily_snapshots(snapshots))


def rebuild_fact_and_history(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Rebuild the fact table, then read three of its columns to rebuild the rank history."""
    rebuild_fact(warehouse, snapshots)
    warehouse.replace_table(
        DIM_COIN_HISTORY, build_resumable_history(warehouse.read(FCT_PRICES))
    )


def _rebuild_fact_and_dependants(warehouse: Warehouse, snapshots: DataFrame) -> None:
    rebuild_fact(warehouse, snapshots)
    fact = warehouse.read(FCT_PRICES)
    # A freshly rebuilt table has no empty partitions, so every partition date has rows.
    days = warehouse.read_partitions(FCT_PRICES).select(
        col("full_date").alias("snapshot_date")
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace_table(
            DIM_COIN_HISTORY, build_resumable_history(fact)
        ),
        lambda: warehouse.replace_table(DIM_DATE, star.dim_date(days)),
    )


def publish_summary(warehouse: Warehouse) -> None:
    """Create or replace the summary view over the fact, coin dimension and history tables."""
    query = SUMMARY_VIEW_SQL.format(
        fact=warehouse.ensure(FCT_PRICES),
        dim=warehouse.ensure(DIM_COIN),
        history=warehouse.ensure(DIM_COIN_HISTORY),
    )
    warehouse.publish_view(SUMMARY_VIEW, query)


def read_summary(warehouse: Warehouse) -> DataFrame:
    """Read the summary view, publishing it first if it is missing from the session catalog."""
    if not warehouse.has_view(SUMMARY_VIEW):
        publish_summary(warehouse)
    return warehouse.read_view(SUMMARY_VIEW)


def refresh_all(warehouse: Warehouse, snapshots: DataFrame | None = None) -> None:
    """Rebuild the dimensions, fact table, history and view, by default from the raw table.

    Withdrawn quotes are excluded.
    """
    snapshots = get_active_snapshots(warehouse, snapshots)
    run_concurrently(
        warehouse.spark,
        lambda: _rebuild_fact_and_dependants(warehouse, snapshots),
        lambda: warehouse.replace_table(DIM_COIN, star.dim_coin_latest(snapshots)),
    )
    publish_summary(warehouse)


def describe_models(warehouse: Warehouse) -> DataFrame:
    """Return one row per stored model with its row count, distinct coin count and date range."""
    relations = [
        (DIM_COIN.name, warehouse.read(DIM_COIN), lit(None).cast("date")),
        (DIM_DATE.name, warehouse.read(DIM_DATE), col("full_date")),
        (FCT_PRICES.name, warehouse.read(FCT_PRICES), col("full_date")),
        (DIM_COIN_HISTORY.name, warehouse.read(DIM_COIN_HISTORY), col("valid_from")),
        (SUMMARY_VIEW, read_summary(warehouse), col("full_date")),
    ]
    model_stats = []
    for name, df, date_expr in relations:
        coin_count = count_distinct("coin_id") if "coin_id" in df.columns else lit(None)
        model_stats.append(
            df.agg(
                lit(name).alias("relation_name"),
                count("*").alias("row_count"),
                coin_count.cast("long").alias("coin_count"),
                F.min(date_expr).alias("first_date"),
                F.max(date_expr).alias("last_date"),
            )
        )
    return reduce(DataFrame.unionByName, model_stats)
