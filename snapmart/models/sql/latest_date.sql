-- The newest day with snapshots.
-- uses: snapshots
SELECT max(snapshot_date) AS full_date FROM snapshots
