-- Each day's coins from biggest gain to biggest loss.
-- uses: latest_per_day
SELECT full_date AS snapshot_date, row_number() OVER (
    PARTITION BY full_date
    ORDER BY nullif(price_change_24h, 'NaN') DESC NULLS LAST, coin_id NULLS FIRST
) AS position, coin_id, coin_name, symbol, price_usd, price_change_24h, market_cap_rank
FROM latest_per_day
