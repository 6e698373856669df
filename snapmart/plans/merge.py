"""Incremental merges of newly loaded snapshots into the stored models.

Each table ends up identical to a full rebuild, even with late, duplicate or out-of-order rows.
Only shards with changed rows are rewritten, so replaying a batch writes nothing.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    struct,
    trunc,
    when,
)

from snapmart.functions.columns import null_safe_isin
from snapmart.functions.dates import utc_day
from snapmart.models import star
from snapmart.models.history import (
    reconstruct_daily_ranks,
    diff_history,
    build_resumable_history,
)
from snapmart.operators.joins import broadcast_if_small, lookup_join, without
from snapmart.plans.reconcile import diff_rows
from snapmart.schemas import MEASURE_COLUMNS, SNAPSHOT_ORDER
from snapmart.session import materialize, materialize_with_metric, run_concurrently
from snapmart.sources.warehouse import Table, Warehouse
from snapmart.tables import DIM_COIN, DIM_COIN_HISTORY, DIM_DATE, FCT_PRICES

FACT_KEY = ("coin_id", "full_date")
VERSION_KEY = ("coin_id", "valid_from", "valid_to")


def merge_coins(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Upsert the snapshots' coins into the coin dimension."""
    warehouse.fold_in(
        DIM_COIN, star.dim_coin_latest(snapshots), ["coin_id"], star.newest_labels
    )


def merge_dates(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Insert missing dates into the date dimension."""
    warehouse.upsert(DIM_DATE, star.dim_date(snapshots), ["full_date"])


def merge_fact(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Merge the snapshots into the fact table, keeping the latest row per coin and day.

    Other days are unchanged. Returns the latest incoming snapshot per coin and day, already
    materialized, whether or not it was written.
    """
    return warehouse.fold_in(FCT_PRICES, snapshots, FACT_KEY, star.daily_snapshots)


def merge_fact_with_actions(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Merge like :func:`merge_fact`, and return the key and ``merge_action`` of each upserted row.

    Days with no rows to upsert are not rewritten.
    """
    candidates, days = materialize_with_metric(
        star.daily_snapshots(snapshots), collect_set(struct("full_date"))
    )
    stored = warehouse.read(FCT_PRICES).filter(
        null_safe_isin("full_date", (day[0] for day in days))
    )
    stored_by_key = stored.select(*FACT_KEY, struct(*SNAPSHOT_ORDER).alias("stored"))
    existing = col("stored")
    same_measures = struct(*MEASURE_COLUMNS) == struct(
        *(existing[name].alias(name) for name in MEASURE_COLUMNS)
    )
    action = (
        when(existing.isNull(), "inserted")
        .when(same_measures, "unchanged")
        .otherwise("updated")
    )
    joined = lookup_join(candidates, stored_by_key, FACT_KEY).withColumn(
        "merge_action", action
    )
    upserts = materialize(
        joined.filter(existing.isNull() | (struct(*SNAPSHOT_ORDER) > existing)).drop(
            "stored"
        )
    )
    warehouse.upsert(FCT_PRICES, upserts.drop("merge_action"), FACT_KEY)
    return upserts.select(*FACT_KEY, "merge_action")


def _compute_history_diff(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Compare the recomputed versions with the stored ones, using :func:`diff_rows`.

    A late-arriving row can split, merge or remove existing versions, so each coin's versions are
    recomputed from its earliest date in the snapshots. Earlier dates and other shards are not read.
    """
    day = col("full_date")
    since = col("since")
    observation = Observation()
    start_dates = snapshots.groupBy("coin_id").agg(
        utc_day(F.min("fetched_at")).alias("since")
    )
    coins = broadcast_if_small(
        start_dates.observe(observation, F.min(since).alias("day"))
    )
    earliest_date = lit(observation.get["day"]).cast("date")
    recent_versions = warehouse.read_shards(DIM_COIN_HISTORY, coins).filter(
        isnull("closed_in") | (col("closed_in") >= trunc(earliest_date, "month"))
    )
    affected_versions = materialize(
        lookup_join(recent_versions, coins, ["coin_id"], "inner").filter(
            coalesce("valid_to", since) >= since
        )
    )
    recent_facts = warehouse.read_shards(FCT_PRICES, coins).filter(day >= earliest_date)
    fact = lookup_join(recent_facts, coins, ["coin_id"], "inner")
    # Deduplicate: an interrupted merge can leave a version in both its old and new partitions.
    seed_ranks = reconstruct_daily_ranks(affected_versions, "since").distinct()
    return diff_rows(
        build_resumable_history(fact.filter(day >= since), seed_ranks),
        affected_versions,
    )


def apply_diff(
    warehouse: Warehouse, table: Table, diff: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Apply a :func:`diff_rows` result to a table, and return the deleted and inserted rows."""
    is_insert = col("balance") > 0

    def apply_changes(stored: DataFrame, staged: DataFrame) -> DataFrame:
        unchanged = without(stored, staged.filter(~is_insert), keys)
        return unchanged.unionByName(staged.filter(is_insert).drop("balance"))

    applied = warehouse.merge(table, diff, apply_changes)
    return applied.filter(~is_insert), applied.filter(is_insert)


def revise_history(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Update the history for snapshots added to or removed from the fact table; return changes."""
    diff = _compute_history_diff(warehouse, snapshots)
    return diff_history(*apply_diff(warehouse, DIM_COIN_HISTORY, diff, VERSION_KEY))


def merge_history(
    warehouse: Warehouse,
    snapshots: DataFrame,
    alongside: Sequence[Callable[[Warehouse, DataFrame], object]] = (),
) -> DataFrame:
    """Merge the snapshots into the fact and history tables, and return the changed versions.

    The snapshots are scanned once, for the fact merge. The history update and any concurrent
    merges in ``alongside`` receive only the latest snapshot per coin and day.
    """
    daily_snapshots = merge_fact(warehouse, snapshots)
    steps = (
        partial(step, warehouse, daily_snapshots)
        for step in (revise_history, *alongside)
    )
    return run_concurrently(warehouse.spark, *steps)[0]


def merge_all(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Update both dimensions, the fact table and the history. The summary view needs no refresh."""
    run_concurrently(
        warehouse.spark,
        lambda: merge_history(warehouse, snapshots, alongside=[merge_dates]),
        # Use all snapshots, since a coin's first snapshot may not be the latest of that day.
        lambda: merge_coins(warehouse, snapshots),
    )
