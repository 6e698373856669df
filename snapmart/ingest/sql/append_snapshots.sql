-- The collected snapshots as rows of the raw table.
-- uses: snapshots
SELECT * EXCLUDE (loaded_at) FROM snapshots
