-- The fact rows with a coin id and a usable market cap, placed by it within their day.
-- uses: fct_prices
SELECT *, row_number() OVER (PARTITION BY full_date ORDER BY market_cap DESC, coin_id) AS place
FROM fct_prices
WHERE coin_id IS NOT NULL AND isfinite(market_cap) AND market_cap > 0
