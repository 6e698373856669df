"""Quarantine bad quotes that were already loaded and repair the models incrementally.

The raw table is not modified. The quarantine table records which raw rows are excluded, and
later rebuilds and merges exclude those rows too.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    struct,
    trunc,
    when,
)

from snapmart.functions.columns import null_safe_isin
from snapmart.functions.dates import utc_day, with_snapshot_date
from snapmart.functions.numbers import is_positive
from snapmart.ingest.raw import QUOTE_KEY, get_active_snapshots
from snapmart.models import star
from snapmart.operators.joins import broadcast_if_small, lookup_join
from snapmart.plans.merge import FACT_KEY, apply_diff, revise_history
from snapmart.plans.reconcile import diff_rows
from snapmart.quality.quotes import price_spikes
from snapmart.schemas import MEASURE_COLUMNS, RAW_COLUMNS
from snapmart.session import materialize, materialize_with_metric, run_concurrently
from snapmart.sources.warehouse import Warehouse
from snapmart.tables import (
    DIM_COIN,
    DIM_DATE,
    FACT_REPAIRS,
    FCT_PRICES,
    WITHDRAWN_QUOTES,
)


def find_bad_quotes(snapshots: DataFrame) -> DataFrame:
    """Return all rows with a bad non-null price, including duplicates, with a ``reason`` column.

    The reason is 'unusable_price' (not finite and positive) or 'spike' (see :func:`price_spikes`).
    """
    spikes = broadcast_if_small(price_spikes(snapshots).select(*QUOTE_KEY, "direction"))
    reason = when(~is_positive("price_usd"), "unusable_price").when(
        isnotnull("direction"), "spike"
    )
    flagged = lookup_join(snapshots.select(*RAW_COLUMNS), spikes, QUOTE_KEY)
    return flagged.select(*RAW_COLUMNS, reason.alias("reason")).dropna(
        subset=["reason"]
    )


def withdraw_quotes(
    warehouse: Warehouse, snapshots: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Quarantine ``quotes``, repair the models built from ``snapshots``, and return fact changes.

    ``quotes`` must have the nine raw columns and a ``reason``. Every row matching a quote on coin,
    time and price is excluded. The result equals a full rebuild from the remaining rows, but only
    shards with changed rows are rewritten. The call is idempotent: rerunning it completes an
    interrupted repair and is a no-op after that.

    Returns the fact rows that this call 'deleted', or 'updated' in any measure. Use
    :func:`read_repairs` for the changes from all calls, including interrupted ones.
    """
    deduplicated = quotes.groupBy(*RAW_COLUMNS).agg(
        F.min("reason").alias("reason"), count("*").alias("copies")
    )
    withdrawn, date_rows = materialize_with_metric(
        deduplicated.withColumn("full_date", utc_day("fetched_at")),
        collect_set(struct("full_date")),
    )
    days = [day for (day,) in date_rows]
    warehouse.upsert(
        WITHDRAWN_QUOTES,
        _with_month_partition(withdrawn).drop("full_date"),
        RAW_COLUMNS,
    )

    remaining = get_active_snapshots(warehouse, with_snapshot_date(snapshots))
    changes = _repair_fact(warehouse, remaining, withdrawn, days)
    run_concurrently(
        warehouse.spark,
        lambda: revise_history(warehouse, withdrawn),
        lambda: _repair_coins(warehouse, remaining, withdrawn),
        lambda: _repair_dates(warehouse, days),
    )
    return changes


def read_repairs(warehouse: Warehouse) -> DataFrame:
    """Read the log of all fact repairs, in the format returned by :func:`withdraw_quotes`."""
    return warehouse.read(FACT_REPAIRS).drop("fetched_in")


def _with_month_partition(df: DataFrame) -> DataFrame:
    return df.withColumn("fetched_in", trunc("full_date", "month"))


def _repair_fact(
    warehouse: Warehouse,
    remaining: DataFrame,
    withdrawn: DataFrame,
    days: Sequence[date],
) -> DataFrame:
    """Recompute the latest snapshot for each affected coin and day, and log the changes."""
    affected_keys = broadcast_if_small(withdrawn.select(*FACT_KEY).distinct())
    stored = warehouse.read(FCT_PRICES).filter(null_safe_isin("full_date", days))
    candidates = remaining.filter(null_safe_isin("snapshot_date", days))
    candidates = candidates.withColumn("full_date", col("snapshot_date"))
    expected = star.daily_snapshots(
        lookup_join(candidates, affected_keys, FACT_KEY, "left_semi")
    )
    diff = materialize(
        diff_rows(expected, lookup_join(stored, affected_keys, FACT_KEY, "left_semi"))
    )
    changes = _summarize_fact_changes(diff)
    # Write the log first: the old rows are lost once the fact table is overwritten.
    warehouse.upsert(FACT_REPAIRS, _with_month_partition(changes), changes.columns)
    apply_diff(warehouse, FCT_PRICES, diff, FACT_KEY)
    return changes


def _repair_coins(
    warehouse: Warehouse, remaining: DataFrame, withdrawn: DataFrame
) -> None:
    """Recompute dimension rows for coins with a quote withdrawn at their first or last seen time."""
    stored = warehouse.read(DIM_COIN)
    key = ["coin_id"]
    bounds = stored.withColumn(
        "fetched_at", explode(array("first_seen_at", "last_seen_at"))
    )
    affected = lookup_join(
        bounds, withdrawn.select(*key, "fetched_at"), [*key, "fetched_at"], "left_semi"
    )
    coins = broadcast_if_small(affected.select(*key).distinct())
    if not coins.isEmpty():
        expected = star.dim_coin_latest(lookup_join(remaining, coins, key, "left_semi"))
        diff = diff_rows(expected, lookup_join(stored, coins, key, "left_semi"))
        apply_diff(warehouse, DIM_COIN, diff, key)


def _repair_dates(warehouse: Warehouse, days: Sequence[date]) -> None:
    """Delete from the date dimension any of ``days`` that no longer have fact rows."""
    is_affected = null_safe_isin("full_date", days)
    fact = (
        warehouse.read(FCT_PRICES)
        .filter(is_affected)
        .withColumnRenamed("full_date", "snapshot_date")
    )
    diff = diff_rows(star.dim_date(fact), warehouse.read(DIM_DATE).filter(is_affected))
    apply_diff(warehouse, DIM_DATE, diff, ["full_date"])


def _summarize_fact_changes(diff: DataFrame) -> DataFrame:
    old = col("old")
    new = col("new")
    is_added = col("balance") > 0
    paired = lookup_join(
        diff.filter(~is_added).select(*FACT_KEY, struct(*MEASURE_COLUMNS).alias("old")),
        diff.filter(is_added).select(*FACT_KEY, struct(*MEASURE_COLUMNS).alias("new")),
        FACT_KEY,
    )
    return paired.filter(~old.eqNullSafe(new)).select(
        *FACT_KEY,
        when(new.isNull(), "deleted").otherwise("updated").alias("repair_action"),
        old["price_usd"].alias("old_price_usd"),
        "new.*",
    )
