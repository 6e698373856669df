-- Rank versions in which being unranked is a state of its own.
-- uses: previous_value
SELECT coin_id, market_cap_rank, full_date AS valid_from,
    lead(full_date) OVER days AS valid_to, lead(full_date) OVER days IS NULL AS is_current
FROM previous_value
WHERE is_first OR previous IS DISTINCT FROM market_cap_rank
WINDOW days AS (PARTITION BY coin_id ORDER BY full_date)
