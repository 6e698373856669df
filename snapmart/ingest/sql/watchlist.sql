-- The snapshots of the coins on any configured list.
-- uses: snapshots, watchlist_members
SELECT * EXCLUDE (loaded_at, snapshot_date)
FROM snapshots SEMI JOIN watchlist_members USING (coin_id)
