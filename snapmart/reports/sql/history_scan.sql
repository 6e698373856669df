-- Every snapshot, numbered in time order.
-- uses: sequenced_snapshots
SELECT row_number() OVER (ORDER BY fetched_at, coin_id NULLS FIRST, seq) AS position,
    * EXCLUDE (loaded_at, seq)
FROM sequenced_snapshots
