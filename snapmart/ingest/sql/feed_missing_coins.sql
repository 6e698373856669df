-- The members that some loaded run of their list did not return.
-- uses: feed_pages, normalize_records, watchlist_members
WITH expected AS (
    SELECT DISTINCT watchlist_id, coin_id, run_id, run_stamp
    FROM feed_pages JOIN watchlist_members USING (watchlist_id)
    WHERE run_loads
), returned AS (
    SELECT DISTINCT run_id, coin_id, true AS came FROM normalize_records
)
SELECT watchlist_id, coin_id, count(*) AS run_count, count(*) - count(came) AS missed_runs,
    max(run_stamp) FILTER (came) AS last_returned_at
FROM expected LEFT JOIN returned USING (run_id, coin_id)
GROUP BY ALL
HAVING missed_runs > 0
