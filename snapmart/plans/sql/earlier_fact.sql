-- The fact table of the loads before March 2024.
-- uses: sequenced_snapshots
SELECT coin_id, snapshot_date AS full_date, price_usd, market_cap, market_cap_rank, volume_24h,
    price_change_24h
FROM sequenced_snapshots
WHERE loaded_at < TIMESTAMP '2024-03-01'
QUALIFY seq = max(seq) OVER (PARTITION BY coin_id, snapshot_date)
