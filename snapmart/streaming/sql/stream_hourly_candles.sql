-- Open, high, low and close per coin and hour once every batch has arrived.
-- uses: price_points
SELECT coin_id, date_trunc('hour', fetched_at) AS hour_start,
    first(price_usd ORDER BY fetched_at, price_usd) AS open_price,
    max(price_usd) AS high_price, min(price_usd) AS low_price,
    last(price_usd ORDER BY fetched_at, price_usd) AS close_price, count(*) AS point_count
FROM price_points
GROUP BY ALL
