-- The snapshots of the coins on the default list.
-- uses: snapshots
SELECT * EXCLUDE (loaded_at, snapshot_date) FROM snapshots SEMI JOIN tracked_coins USING (coin_id)
