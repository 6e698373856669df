-- Open, high, low and close per coin by day, week and month.
-- uses: price_points
SELECT coin_id, grain, date_trunc(grain, fetched_at)::DATE AS period_start,
    first(price_usd ORDER BY fetched_at, price_usd) AS open_price,
    max(price_usd) AS high_price, min(price_usd) AS low_price,
    last(price_usd ORDER BY fetched_at, price_usd) AS close_price, count(*) AS point_count
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM price_points)
GROUP BY ALL
