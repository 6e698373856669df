-- Each day's reported change beside the one implied by the price stored a day earlier.
-- uses: latest_per_day, price_points
WITH candidates AS (
    SELECT coin_id, full_date, base.fetched_at AS base_fetched_at,
        price_change_24h AS reported_change,
        (quote.price_usd / base.price_usd - 1) * 100 AS implied_change,
        base.price_usd AS base_price,
        abs(epoch_us(base.fetched_at + INTERVAL 1 DAY) - epoch_us(quote.fetched_at)) AS micros_off
    FROM latest_per_day quote JOIN price_points base USING (coin_id)
    WHERE isfinite(quote.price_usd) AND quote.price_usd > 0 AND isfinite(price_change_24h)
)
SELECT * EXCLUDE (base_price, micros_off), abs(reported_change - implied_change) > 2 AS disagrees
FROM candidates
WHERE micros_off <= 3600000000
QUALIFY row_number() OVER (
    PARTITION BY coin_id, full_date ORDER BY micros_off, base_fetched_at, base_price DESC
) = 1
