-- The change of each close on the newest day over 7, 30 and 90 days, in percent.
-- uses: closes, latest_date
WITH changes AS (
    SELECT coin_id, today.full_date, today.close_price, today.full_date - past.full_date AS age,
        (today.close_price / past.close_price - 1) * 100 AS change
    FROM closes today JOIN closes past USING (coin_id)
    WHERE today.full_date = (FROM latest_date)
)
SELECT coin_id, full_date, close_price,
    arg_min(change, age) FILTER (age >= 7) AS change_7d,
    arg_min(change, age) FILTER (age >= 30) AS change_30d,
    arg_min(change, age) FILTER (age >= 90) AS change_90d
FROM changes
GROUP BY ALL
