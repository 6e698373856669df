-- The runs of days on which a coin went unreported.
-- uses: fct_prices, latest_date
WITH due AS (
    SELECT coin_id, unnest(
        generate_series(min(full_date), (FROM latest_date), INTERVAL 1 DAY)
    )::DATE AS full_date
    FROM fct_prices
    WHERE coin_id IS NOT NULL
    GROUP BY coin_id
), missed AS (
    SELECT *, full_date - (row_number() OVER (PARTITION BY coin_id ORDER BY full_date))::INT AS run
    FROM due ANTI JOIN fct_prices USING (coin_id, full_date)
)
SELECT coin_id, min(full_date) AS gap_start, max(full_date) AS gap_end, count(*) AS missing_days,
    max(full_date) = (FROM latest_date) AS still_open
FROM missed
GROUP BY coin_id, run
