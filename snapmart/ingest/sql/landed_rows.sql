-- The raw rows of the files without a bad line, with the name of each row's file.
-- uses: landed_lines
SELECT record ->> 'coin_id' AS coin_id, record ->> 'coin_name' AS coin_name,
    record ->> 'symbol' AS symbol,
    (record ->> 'price_usd')::DOUBLE AS price_usd,
    (record ->> 'market_cap')::DOUBLE AS market_cap,
    (record ->> 'market_cap_rank')::BIGINT AS market_cap_rank,
    (record ->> 'volume_24h')::DOUBLE AS volume_24h,
    (record ->> 'price_change_24h')::DOUBLE AS price_change_24h,
    fetched_at, fetched_at::DATE AS snapshot_date, file_name
FROM landed_lines
QUALIFY count(reason) OVER (PARTITION BY file_name) = 0
