-- The days with snapshots, numbered from the newest.
-- uses: dim_date
SELECT row_number() OVER (ORDER BY full_date DESC) AS position, full_date AS snapshot_date
FROM dim_date
