-- The stretches of at least three equal closes.
-- uses: closes
WITH runs AS (
    SELECT *, max(full_date) OVER (PARTITION BY coin_id) AS last_close,
        row_number() OVER (PARTITION BY coin_id ORDER BY full_date)
        - row_number() OVER (PARTITION BY coin_id, close_price ORDER BY full_date) AS run
    FROM closes
)
SELECT coin_id, min(full_date) AS first_date, max(full_date) AS last_date, close_price,
    count(*) AS close_count, max(full_date) = max(last_close) AS is_ongoing
FROM runs
GROUP BY coin_id, close_price, run
HAVING count(*) >= 3
