-- A chained index of the 100 largest coins of the preceding day with snapshots.
-- uses: closes, dim_date
WITH days AS (
    SELECT full_date, lag(full_date) OVER (ORDER BY full_date) AS base_date FROM dim_date
), largest AS (
    SELECT coin_id, full_date AS base_date, close_price AS base_price, market_cap AS weight
    FROM closes
    WHERE isfinite(market_cap) AND market_cap > 0
    QUALIFY row_number() OVER (PARTITION BY full_date ORDER BY market_cap DESC, coin_id) <= 100
), members AS (
    SELECT full_date, weight, close_price / base_price - 1 AS coin_return
    FROM largest JOIN days USING (base_date) JOIN closes USING (coin_id, full_date)
    WHERE greatest(close_price, base_price) <= 3 * least(close_price, base_price)
), steps AS (
    SELECT full_date, count(weight) AS member_count,
        sum(weight * coin_return) / sum(weight) AS index_return
    FROM days LEFT JOIN members USING (full_date)
    GROUP BY full_date
)
SELECT *, 100 * coalesce(product(1 + index_return) OVER (ORDER BY full_date), 1) AS index_level
FROM steps
