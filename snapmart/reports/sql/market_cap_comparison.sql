-- Each day's market caps, largest first.
-- uses: latest_per_day
SELECT full_date AS snapshot_date, row_number() OVER (
    PARTITION BY full_date ORDER BY nullif(market_cap, 'NaN') DESC NULLS LAST, coin_id NULLS FIRST
) AS position, coin_id, coin_name, market_cap
FROM latest_per_day
