-- For every day of loading, the summary rebuilt from the snapshots loaded by its end.
-- uses: sequenced_snapshots
WITH facts AS (
    SELECT *, snapshot_date AS full_date,
        max(snapshot_date) OVER (PARTITION BY as_of_date) AS newest
    FROM (SELECT DISTINCT loaded_at::DATE AS as_of_date FROM sequenced_snapshots)
    JOIN sequenced_snapshots ON loaded_at::DATE <= as_of_date
    QUALIFY seq = max(seq) OVER (PARTITION BY as_of_date, coin_id, snapshot_date)
), steps AS (
    SELECT *,
        lag(market_cap_rank) OVER (PARTITION BY as_of_date, coin_id ORDER BY full_date) AS previous
    FROM facts
), current_versions AS (
    SELECT as_of_date, coin_id, full_date AS rank_changed_on,
        lag(market_cap_rank) OVER versions AS previous_rank
    FROM steps
    WHERE coalesce(previous <> market_cap_rank, previous IS NULL)
    WINDOW versions AS (PARTITION BY as_of_date, coin_id ORDER BY full_date)
    QUALIFY lead(full_date) OVER versions IS NULL
)
SELECT as_of_date, coin_id, coin_name, symbol, full_date, price_usd, market_cap, market_cap_rank,
    price_change_24h, rank_changed_on, previous_rank
FROM facts JOIN current_versions USING (as_of_date, coin_id)
WHERE full_date = newest
