-- The correlations of daily returns among the newest day's 100 largest coins.
-- uses: daily_returns, top_by_market_cap
WITH largest AS (
    SELECT * FROM daily_returns SEMI JOIN top_by_market_cap USING (coin_id)
    WHERE daily_return IS NOT NULL
)
SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(*) AS day_count, CASE
    WHEN count(DISTINCT a.daily_return) > 1 AND count(DISTINCT b.daily_return) > 1
    THEN corr(a.daily_return, b.daily_return)
END AS correlation
FROM largest a JOIN largest b ON a.full_date = b.full_date AND a.coin_id < b.coin_id
GROUP BY ALL
HAVING count(*) >= 30
