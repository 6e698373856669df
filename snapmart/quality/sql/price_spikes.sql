-- The prices that are more than three times both neighbours, or less than a third of both.
-- uses: price_points
WITH neighbours AS (
    SELECT *, lag(price_usd) OVER points AS previous_price,
        lead(price_usd) OVER points AS next_price
    FROM price_points
    WINDOW points AS (PARTITION BY coin_id ORDER BY fetched_at, price_usd)
)
SELECT *, CASE
    WHEN price_usd > 3 * previous_price AND price_usd > 3 * next_price THEN 'up'
    WHEN previous_price > 3 * price_usd AND next_price > 3 * price_usd THEN 'down'
END AS direction
FROM neighbours
WHERE direction IS NOT NULL
