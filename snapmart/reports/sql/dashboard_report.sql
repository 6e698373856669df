-- The newest day's raw snapshots with their three positions and their total market cap.
-- uses: sequenced_snapshots, latest_date
SELECT snapshot_date, * EXCLUDE (snapshot_date, loaded_at, seq),
    row_number() OVER (
        ORDER BY market_cap_rank NULLS LAST, coin_id NULLS FIRST, seq
    ) AS rank_position,
    row_number() OVER (
        ORDER BY nullif(market_cap, 'NaN') DESC NULLS LAST, coin_id NULLS FIRST, seq
    ) AS cap_position,
    row_number() OVER (
        ORDER BY nullif(price_change_24h, 'NaN') DESC NULLS LAST, coin_id NULLS FIRST, seq
    ) AS change_position,
    coalesce(sum(nullif(market_cap, 'NaN')) OVER (), 0) AS total_market_cap
FROM sequenced_snapshots
WHERE snapshot_date = (FROM latest_date)
