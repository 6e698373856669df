-- Each coin's last whole snapshot of each day.
-- uses: sequenced_snapshots
SELECT * EXCLUDE (loaded_at, snapshot_date, seq), snapshot_date AS full_date
FROM sequenced_snapshots
QUALIFY seq = max(seq) OVER (PARTITION BY coin_id, snapshot_date)
