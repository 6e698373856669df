-- A close for every day from a coin's first close to its last.
-- uses: closes
WITH days AS (
    SELECT coin_id,
        unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS full_date
    FROM closes
    GROUP BY coin_id
)
SELECT days.*, close_price, closes.full_date AS observed_on,
    closes.full_date < days.full_date AS is_filled
FROM days ASOF JOIN closes ON closes.coin_id = days.coin_id AND closes.full_date <= days.full_date
