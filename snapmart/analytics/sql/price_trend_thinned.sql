-- Each day's first, last, lowest and highest point per coin.
-- uses: price_points
WITH kept AS (
    SELECT * FROM price_points
    WINDOW one_day AS (PARTITION BY coin_id, fetched_at::DATE)
    QUALIFY 1 IN (
        row_number() OVER (one_day ORDER BY fetched_at, price_usd),
        row_number() OVER (one_day ORDER BY fetched_at DESC, price_usd DESC),
        row_number() OVER (one_day ORDER BY price_usd, fetched_at),
        row_number() OVER (one_day ORDER BY price_usd DESC, fetched_at)
    )
)
SELECT coin_id, row_number() OVER (PARTITION BY coin_id ORDER BY fetched_at, price_usd) AS position,
    fetched_at, price_usd
FROM kept
