-- Each daily rank beside the coin's rank on its preceding reported day.
-- uses: fct_prices
SELECT coin_id, full_date, market_cap_rank,
    lag(market_cap_rank) OVER days AS previous, row_number() OVER days = 1 AS is_first
FROM fct_prices
WINDOW days AS (PARTITION BY coin_id ORDER BY full_date)
