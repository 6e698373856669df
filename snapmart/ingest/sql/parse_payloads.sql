-- One row per coin of every good page, under the feed's keys.
-- uses: feed_pages
SELECT response_id, run_id,
    record ->> 'id' AS id, record ->> 'name' AS name, record ->> 'symbol' AS symbol,
    (record ->> 'current_price')::DOUBLE AS current_price,
    (record ->> 'market_cap')::DOUBLE AS market_cap,
    (record ->> 'market_cap_rank')::BIGINT AS market_cap_rank,
    (record ->> 'total_volume')::DOUBLE AS total_volume,
    (record ->> 'price_change_percentage_24h')::DOUBLE AS price_change_percentage_24h
FROM (SELECT response_id, run_id, unnest(records) AS record FROM feed_pages WHERE verdict = 'ok')
