-- Each distinct snapshot with its first arrival and its number of copies.
-- uses: snapshots
SELECT * EXCLUDE (loaded_at, snapshot_date), min(loaded_at) AS loaded_at, count(*) AS copies,
    snapshot_date
FROM snapshots
GROUP BY ALL
