-- Every fact row with its coin's newest name and symbol.
-- uses: fct_prices, latest_snapshots
SELECT fct_prices.*, coin_name, symbol FROM fct_prices JOIN latest_snapshots USING (coin_id)
