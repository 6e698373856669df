-- The feed's rank beside the rank that the day's market caps imply.
-- uses: market_caps
SELECT coin_id, full_date, market_cap_rank, rank() OVER by_cap AS computed_rank,
    market_cap_rank - rank() OVER by_cap AS rank_gap,
    nullif(count(market_cap_rank) OVER same_rank, 0) AS coins_at_rank
FROM market_caps
WINDOW by_cap AS (PARTITION BY full_date ORDER BY market_cap DESC),
    same_rank AS (PARTITION BY full_date, market_cap_rank)
