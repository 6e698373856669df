-- The rank history of the loads before March 2024.
-- uses: earlier_fact
WITH steps AS (
    SELECT *, lag(market_cap_rank) OVER (PARTITION BY coin_id ORDER BY full_date) AS previous
    FROM earlier_fact
)
SELECT coin_id, market_cap_rank, full_date AS valid_from,
    lead(full_date) OVER days AS valid_to, lead(full_date) OVER days IS NULL AS is_current
FROM steps
WHERE coalesce(previous <> market_cap_rank, previous IS NULL)
WINDOW days AS (PARTITION BY coin_id ORDER BY full_date)
