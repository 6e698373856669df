-- The daily fact over the snapshots, the good runs and the good files, with its raw rows counted.
-- uses: append_snapshots, feed_ingest, ndjson_load
WITH stored AS (
    SELECT * FROM append_snapshots
    UNION ALL BY NAME SELECT * FROM feed_ingest
    UNION ALL BY NAME SELECT * FROM ndjson_load
)
SELECT coin_id, snapshot_date AS full_date, price_usd, market_cap, market_cap_rank, volume_24h,
    price_change_24h, count(*) OVER (PARTITION BY coin_id, snapshot_date) AS raw_rows
FROM stored
WHERE fetched_at IS NOT NULL
QUALIFY raw_rows = row_number() OVER (
    PARTITION BY coin_id, snapshot_date
    ORDER BY fetched_at, coin_name NULLS FIRST, symbol NULLS FIRST, price_usd NULLS FIRST,
        market_cap NULLS FIRST, market_cap_rank NULLS FIRST, volume_24h NULLS FIRST,
        price_change_24h NULLS FIRST
)
