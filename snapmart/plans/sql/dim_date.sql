-- The days on which snapshots were taken.
-- uses: date_parts
SELECT DISTINCT * EXCLUDE (fetched_at) FROM date_parts
