-- The fact rows with a coin id and a usable price.
-- uses: fct_prices
SELECT * RENAME (price_usd AS close_price)
FROM fct_prices
WHERE coin_id IS NOT NULL AND isfinite(price_usd) AND price_usd > 0
