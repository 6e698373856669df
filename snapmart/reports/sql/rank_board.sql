-- Each day's coins in order of rank.
-- uses: latest_per_day
SELECT full_date AS snapshot_date, row_number() OVER (
    PARTITION BY full_date ORDER BY market_cap_rank NULLS LAST, coin_id NULLS FIRST
) AS position, * EXCLUDE (full_date)
FROM latest_per_day
