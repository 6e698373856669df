-- The UTC day of every fetch.
-- uses: snapshots
SELECT DISTINCT fetched_at, snapshot_date AS full_date FROM snapshots
