"""Definitions of all tables that the jobs store in a warehouse namespace."""

from dataclasses import replace

from snapmart.schemas import COIN_SCHEMA, MEASURE_SCHEMA, RAW_SCHEMA, SNAPSHOT_SCHEMA
from snapmart.sources.warehouse import Table

# Ingestion. ``source`` identifies the feed run or landing file that a raw row came from.
RAW = Table(
    "raw_snapshots",
    f"{SNAPSHOT_SCHEMA}, source string, snapshot_date date, load_id string",
    partition_by=("snapshot_date", "load_id"),
)
RAW_COMPACTED = Table(
    "raw_compacted",
    f"{SNAPSHOT_SCHEMA}, copies bigint, snapshot_date date",
    partition_by=("snapshot_date",),
)
# Feed runs and files known to be fully loaded into the raw table.
LOADED_SOURCES = Table("loaded_sources", "source string", shard_by="source")
# Rows excluded from all models. They remain in the raw table, where each occurs ``copies`` times.
WITHDRAWN_QUOTES = Table(
    "withdrawn_quotes",
    f"{RAW_SCHEMA}, reason string, copies bigint, fetched_in date",
    partition_by=("fetched_in",),
)
# Audit log of fact rows changed by a withdrawal, with the old price and the new measures.
FACT_REPAIRS = Table(
    "fact_repairs",
    "coin_id string, full_date date, repair_action string, old_price_usd double, "
    f"{MEASURE_SCHEMA}, fetched_in date",
    partition_by=("fetched_in",),
)
REJECTED_RESPONSES = Table(
    "rejected_responses",
    "response_id bigint, run_id bigint, watchlist_id bigint, page int, received_at timestamp, "
    "http_status int, body string, verdict string, load_id string",
    partition_by=("load_id",),
)
REJECTED_FILES = Table(
    "rejected_files",
    "file_name string, reason string, bad_lines bigint, load_id string",
    partition_by=("load_id",),
)
REJECTED_LINES = Table(
    "rejected_lines",
    "file_name string, line_no bigint, reason string, line_text string, load_id string",
    partition_by=("load_id",),
)

# Star schema. Each fact row also stores the timestamp and labels of its source snapshot,
# so a merge can resolve conflicts with late-arriving rows without reading raw data.
FCT_PRICES = Table(
    "fct_prices",
    f"coin_id string, {MEASURE_SCHEMA}, "
    "fetched_at timestamp, coin_name string, symbol string, full_date date",
    partition_by=("full_date",),
    shard_by="coin_id",
)
DIM_COIN = Table(
    "dim_coin",
    f"{COIN_SCHEMA}, first_seen_at timestamp, last_seen_at timestamp",
    shard_by="coin_id",
)
DIM_COIN_LABELS = Table("dim_coin_labels", COIN_SCHEMA, shard_by="coin_id")
DIM_DATE = Table(
    "dim_date",
    "full_date date, month bigint, day bigint, year bigint",
    partition_by=("year",),
)
# Partitioned by the month of ``valid_to``, so current versions have their own partitions
# and a merge skips versions that expired before its earliest date.
DIM_COIN_HISTORY = Table(
    "dim_coin_history",
    "coin_id string, market_cap_rank bigint, valid_from date, valid_to date, is_current boolean, "
    "previous_rank bigint, unranked_on date, closed_in date",
    partition_by=("closed_in",),
    shard_by="coin_id",
)
SUMMARY_VIEW = "daily_summary"
SUMMARY_ARCHIVE = Table(
    "summary_archive",
    f"{COIN_SCHEMA}, full_date date, price_usd double, market_cap double, market_cap_rank bigint, "
    "price_change_24h double, rank_changed_on date, previous_rank bigint, as_of_date date",
    partition_by=("as_of_date",),
)

# Commentary. ``topic`` identifies the requesting job, and ``prompt_digest`` its prompt.
# A failed call is stored as a row with no commentary and the failure reason in ``error``.
COMMENTARY = Table(
    "commentary",
    "snapshot_date date, watchlist_id bigint, reply_id bigint, prompt_digest string, "
    "model string, commentary string, cut_short boolean, error string, generated_at timestamp, "
    "topic string, load_id string",
    partition_by=("topic", "load_id"),
)
HELD_COMMENTARY = Table(
    "held_commentary",
    "reply_id bigint, watchlist_id bigint, model string, commentary string, "
    "generated_at timestamp, reasons array<string>, snapshot_date date",
    partition_by=("snapshot_date",),
)
PUBLISHED_COMMENTARY = Table(
    "published_commentary",
    "watchlist_id bigint, status string, answer_count bigint, held_count bigint, reply_id bigint, "
    "model string, commentary string, snapshot_date date",
    partition_by=("snapshot_date",),
    shard_by="watchlist_id",
)

# Analytics.
DAILY_COIN_SKETCHES = Table(
    "daily_coin_sketches",
    "snapshot_date date, row_count bigint, coins binary, year int",
    partition_by=("year",),
)

# Live tables maintained by the streaming queries.
LATEST_QUOTES = Table("latest_quotes", RAW_SCHEMA, shard_by="coin_id")
MARKET_CONTRIBUTIONS = replace(FCT_PRICES, name="market_contributions")
MARKET_TOTALS = Table(
    "market_totals",
    "snapshot_date date, coin_count bigint, total_market_cap double, total_volume double, year int",
    partition_by=("year",),
)
# ``hour`` is hours since the epoch. Unlike a timestamp, it always has statistics for data skipping.
PRICE_POINTS = Table(
    "price_points",
    "coin_id string, fetched_at timestamp, price_usd double, hour bigint, snapshot_date date, "
    "load_id string",
    partition_by=("snapshot_date", "load_id"),
)
HOURLY_CANDLES = Table(
    "hourly_candles",
    "coin_id string, hour_start timestamp, open_price double, high_price double, "
    "low_price double, close_price double, point_count bigint, snapshot_date date",
    partition_by=("snapshot_date",),
    shard_by="coin_id",
)
LAST_RANKS = Table(
    "last_ranks",
    "coin_id string, fetched_at timestamp, market_cap_rank bigint",
    shard_by="coin_id",
)
RANK_ALERTS = Table(
    "rank_alerts",
    "coin_id string, fetched_at timestamp, loaded_at timestamp, previous_rank bigint, "
    "market_cap_rank bigint, raised_on date, load_id string",
    partition_by=("raised_on", "load_id"),
)
WATCHLIST_ALERTS = Table(
    "watchlist_alerts",
    "watchlist_id bigint, coin_id string, first_seen_at timestamp, largest_change double, "
    "snapshot_date date",
    partition_by=("snapshot_date",),
    shard_by="coin_id",
)

# Tables that accumulate partitions with every load until they are compacted.
APPENDED = (
    RAW,
    REJECTED_RESPONSES,
    REJECTED_FILES,
    REJECTED_LINES,
    COMMENTARY,
    PRICE_POINTS,
    RANK_ALERTS,
)
