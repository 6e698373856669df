-- The coins of every good page, each stamped with the end of its run.
-- uses: normalize_records, feed_pages
SELECT normalize_records.*, run_stamp AS fetched_at
FROM normalize_records JOIN feed_pages USING (response_id)
