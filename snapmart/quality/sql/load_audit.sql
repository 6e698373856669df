-- The daily health of the collected snapshots.
-- uses: snapshots
WITH variants AS (
    SELECT snapshot_date, coin_id, fetched_at, count(*) AS variants
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM snapshots)
    GROUP BY ALL
), days AS (
    SELECT snapshot_date, sum(variants)::BIGINT AS distinct_rows,
        count(coin_id) FILTER (variants > 1) AS conflicts
    FROM variants
    GROUP BY ALL
)
SELECT snapshot_date, count(*) AS row_count, count(DISTINCT fetched_at) AS batch_count,
    count(DISTINCT coin_id) AS coin_count, count(*) - max(distinct_rows) AS repeated_rows,
    max(conflicts) AS conflicting_keys,
    count(*) FILTER (loaded_at > fetched_at + INTERVAL 1 HOUR) AS late_rows,
    count(*) - count(coin_id) AS null_ids, count(*) - count(market_cap_rank) AS null_ranks,
    count(*) - count(*) FILTER (isfinite(price_usd) AND price_usd > 0) AS unusable_prices
FROM snapshots JOIN days USING (snapshot_date)
GROUP BY snapshot_date
