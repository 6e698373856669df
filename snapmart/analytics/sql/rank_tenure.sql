-- Each coin's best and worst rank, and its time near the top.
-- uses: dim_coin_history_null_safe, dim_coin_latest
WITH versions AS (
    SELECT coin_id, market_cap_rank, coalesce(valid_to, last_seen_at::DATE + 1) - valid_from AS held
    FROM dim_coin_history_null_safe JOIN dim_coin_latest USING (coin_id)
)
SELECT coin_id, count(*) AS version_count,
    min(market_cap_rank) AS best_rank, max(market_cap_rank) AS worst_rank,
    sum(if(market_cap_rank <= 10, held, 0))::BIGINT AS days_in_top_10,
    sum(if(market_cap_rank <= 100, held, 0))::BIGINT AS days_in_top_100,
    max(held) FILTER (market_cap_rank IS NOT NULL) AS longest_hold_days
FROM versions
GROUP BY coin_id
