-- The least-squares line of each coin's daily return on the index's.
-- uses: daily_returns, cap_weighted_index
WITH pairs AS (
    SELECT coin_id, daily_return AS y, index_return AS x
    FROM daily_returns JOIN cap_weighted_index USING (full_date)
    WHERE daily_return IS NOT NULL AND index_return IS NOT NULL
)
SELECT coin_id, count(*) AS day_count,
    if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS beta,
    if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS alpha,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, pow(corr(y, x), 2), NULL) AS r_squared
FROM pairs
GROUP BY coin_id
HAVING count(*) >= 30
