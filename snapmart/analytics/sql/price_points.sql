-- The distinct quotes with a coin id and a usable price.
-- uses: snapshots
SELECT DISTINCT coin_id, fetched_at, price_usd
FROM snapshots
WHERE coin_id IS NOT NULL AND isfinite(price_usd) AND price_usd > 0
