"""Streaming alerts for rank changes and large price moves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from snapmart.functions.dates import utc_day
from snapmart.functions.numbers import is_finite
from snapmart.ingest.watchlists import explode_members
from snapmart.operators.joins import lookup_join
from snapmart.operators.ordered import with_running_aggregates
from snapmart.operators.ranking import latest_per_key
from snapmart.session import materialize
from snapmart.sources.warehouse import LOAD_ID
from snapmart.streaming.batches import Batch, Sink
from snapmart.tables import LAST_RANKS, RANK_ALERTS, WATCHLIST_ALERTS

ALERT_THRESHOLD_PERCENT = 20.0


def get_rank_updates(snapshots: DataFrame, last_ranks: DataFrame) -> DataFrame:
    """Return ranked snapshots that were their coin's latest on arrival, with ``previous_rank``.

    ``last_ranks`` holds each coin's latest rank from earlier batches. The latest fetch that
    arrived before a row determines both whether the row is stale and its previous rank. It is
    computed in parallel as a running maximum, whereas a stateful function would need all of a
    coin's rows in one task.
    """
    ranked = snapshots.dropna(subset=["coin_id", "market_cap_rank"])
    # Rows from ``last_ranks`` have a null ``loaded_at``, so they sort first in arrival order.
    prior_ranks = last_ranks.join(
        ranked.select("coin_id").distinct(), "coin_id", "left_semi"
    )
    first_arrivals = (
        ranked.unionByName(prior_ranks, allowMissingColumns=True)
        .groupBy("fetched_at", "coin_id")
        .agg(F.min(struct("loaded_at", "market_cap_rank")).alias("first"))
        .select("coin_id", "fetched_at", "first.*")
    )
    rank_history = with_running_aggregates(
        first_arrivals,
        ["coin_id"],
        ["loaded_at", "fetched_at"],
        inclusive=False,
        newest=("max", struct("fetched_at", "market_cap_rank")),
    )
    is_latest = isnull("newest") | (col("fetched_at") > col("newest.fetched_at"))
    previous_rank = col("newest.market_cap_rank").alias("previous_rank")
    updates = rank_history.filter(isnotnull("loaded_at") & is_latest)
    return updates.select(*first_arrivals.columns, previous_rank)


def raise_rank_alerts(batch: Batch) -> None:
    """Upsert a batch's rank change alerts, then its latest ranks.

    This order makes retries idempotent: a replayed batch either upserts the same alerts again
    or finds only stale rows.
    """
    warehouse = batch.warehouse
    updates = materialize(
        get_rank_updates(batch.rows, warehouse.read_shards(LAST_RANKS, batch.rows))
    )
    changes = updates.filter(col("previous_rank") != col("market_cap_rank"))
    alerts = changes.withColumns(
        {"raised_on": utc_day("loaded_at"), LOAD_ID: lit(batch.load_id)}
    )
    warehouse.upsert(RANK_ALERTS, alerts, ["coin_id", "fetched_at"])
    ranks = updates.select("coin_id", "fetched_at", "market_cap_rank")
    warehouse.upsert(
        LAST_RANKS, latest_per_key(ranks, ["coin_id"], ["fetched_at"]), ["coin_id"]
    )


def stream_rank_changes(snapshots: DataFrame, sink: Sink) -> StreamingQuery:
    """Alert once whenever a newer snapshot changes a coin's rank. Expects batches in load order."""
    return sink.start(snapshots, raise_rank_alerts, appends_to=[RANK_ALERTS])


def _aggregate_largest_moves(moves: DataFrame) -> DataFrame:
    """Return each key's earliest timestamp and largest change by magnitude. Ties favor gains."""
    change = col("largest_change")
    keys = [
        name
        for name in moves.columns
        if name not in ("first_seen_at", "largest_change")
    ]
    largest = when(F.max(change) >= -F.min(change), F.max(change)).otherwise(
        F.min(change)
    )
    return moves.groupBy(*keys).agg(
        F.min("first_seen_at").alias("first_seen_at"), largest.alias("largest_change")
    )


def raise_watchlist_alerts(
    batch: Batch, watchlists: DataFrame, threshold: float = ALERT_THRESHOLD_PERCENT
) -> None:
    """Upsert price alerts, aggregating per coin and day before the fan-out join to watchlists."""
    change = col("price_change_24h")
    large_moves = batch.rows.filter(
        is_finite(change) & (F.abs(change) >= threshold)
    ).select(
        "coin_id",
        utc_day("fetched_at").alias("snapshot_date"),
        col("fetched_at").alias("first_seen_at"),
        change.alias("largest_change"),
    )
    alerts = lookup_join(
        _aggregate_largest_moves(large_moves),
        explode_members(watchlists),
        ["coin_id"],
        "inner",
    )
    keys = ["watchlist_id", "coin_id", "snapshot_date"]
    batch.warehouse.fold_in(WATCHLIST_ALERTS, alerts, keys, _aggregate_largest_moves)


def stream_watchlist_alerts(
    snapshots: DataFrame,
    sink: Sink,
    watchlists: DataFrame,
    threshold: float = ALERT_THRESHOLD_PERCENT,
) -> StreamingQuery:
    """Maintain one alert per watchlist, coin and day for moves of ``threshold`` percent or more."""
    return sink.start(
        snapshots, lambda batch: raise_watchlist_alerts(batch, watchlists, threshold)
    )
