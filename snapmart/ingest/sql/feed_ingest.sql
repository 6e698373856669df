-- The raw rows of the runs whose pages are all good.
-- uses: stamp_batch, feed_pages
SELECT * EXCLUDE (response_id, run_id), fetched_at::DATE AS snapshot_date
FROM stamp_batch
WHERE run_id IN (SELECT run_id FROM feed_pages WHERE run_loads)
