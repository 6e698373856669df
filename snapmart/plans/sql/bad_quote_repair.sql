-- The fact rows that change when unusable prices and spikes are taken out of the snapshots.
-- uses: sequenced_snapshots, fct_prices, price_spikes
WITH repaired AS (
    SELECT coin_id, snapshot_date AS full_date, price_usd, market_cap, market_cap_rank, volume_24h,
        price_change_24h
    FROM sequenced_snapshots ANTI JOIN price_spikes USING (coin_id, fetched_at, price_usd)
    WHERE price_usd IS NULL OR (isfinite(price_usd) AND price_usd > 0)
    QUALIFY seq = max(seq) OVER (PARTITION BY coin_id, snapshot_date)
)
SELECT earlier.coin_id, earlier.full_date,
    CASE WHEN repaired.full_date IS NULL THEN 'deleted' ELSE 'updated' END AS repair_action,
    earlier.price_usd AS old_price_usd, repaired.* EXCLUDE (coin_id, full_date)
FROM fct_prices earlier
LEFT JOIN repaired
    ON repaired.coin_id IS NOT DISTINCT FROM earlier.coin_id
    AND repaired.full_date = earlier.full_date
WHERE earlier IS DISTINCT FROM repaired
