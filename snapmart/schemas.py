"""Column lists and explicit schemas. The package never uses schema inference."""

LABEL_COLUMNS = ("coin_name", "symbol")
MEASURE_COLUMNS = (
    "price_usd",
    "market_cap",
    "market_cap_rank",
    "volume_24h",
    "price_change_24h",
)
RAW_COLUMNS = ("coin_id", *LABEL_COLUMNS, *MEASURE_COLUMNS, "fetched_at")

# Sort order for a coin's snapshots. The columns after the timestamp only break ties,
# so the "latest" snapshot is deterministic across runs and partitionings.
SNAPSHOT_TIEBREAK = (*LABEL_COLUMNS, *MEASURE_COLUMNS)
SNAPSHOT_ORDER = ("fetched_at", *SNAPSHOT_TIEBREAK)

COIN_SCHEMA = "coin_id string, coin_name string, symbol string"
MEASURE_SCHEMA = (
    "price_usd double, market_cap double, market_cap_rank bigint, "
    "volume_24h double, price_change_24h double"
)
RAW_SCHEMA = f"{COIN_SCHEMA}, {MEASURE_SCHEMA}, fetched_at timestamp"
SNAPSHOT_SCHEMA = f"{RAW_SCHEMA}, loaded_at timestamp"

# Maps each raw column to its field name in the market feed.
FEED_KEYS = {
    "coin_id": "id",
    "coin_name": "name",
    "symbol": "symbol",
    "price_usd": "current_price",
    "market_cap": "market_cap",
    "market_cap_rank": "market_cap_rank",
    "volume_24h": "total_volume",
    "price_change_24h": "price_change_percentage_24h",
}
FEED_RECORD_SCHEMA = (
    "id string, name string, symbol string, current_price double, market_cap double, "
    "market_cap_rank bigint, total_volume double, price_change_percentage_24h double"
)
