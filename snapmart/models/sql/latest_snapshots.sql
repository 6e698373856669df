-- Each coin's last whole snapshot.
-- uses: sequenced_snapshots
SELECT * EXCLUDE (loaded_at, snapshot_date, seq)
FROM sequenced_snapshots
QUALIFY seq = max(seq) OVER (PARTITION BY coin_id)
