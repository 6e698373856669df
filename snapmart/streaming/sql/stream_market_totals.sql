-- Each day's totals once every batch has arrived.
-- uses: fct_prices
SELECT full_date AS snapshot_date, count(*) AS coin_count,
    coalesce(sum(nullif(market_cap, 'NaN')), 0) AS total_market_cap,
    coalesce(sum(nullif(volume_24h, 'NaN')), 0) AS total_volume
FROM fct_prices
GROUP BY ALL
