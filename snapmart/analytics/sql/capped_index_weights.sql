-- Daily weights of the 100 largest coins. A coin is held at a tenth if it would
-- exceed that with all larger coins held there; the others share what is left.
-- uses: market_caps
WITH members AS (
    SELECT *, place <= 10 AND (1.1 - 0.1 * place) * market_cap
        > 0.1 * sum(market_cap) OVER (PARTITION BY full_date ORDER BY place DESC) AS held
    FROM market_caps
    WHERE place <= 100
)
SELECT full_date, coin_id, market_cap / sum(market_cap) OVER one_day AS uncapped_weight, CASE
    WHEN count(*) OVER one_day <= 10 THEN 1 / count(*) OVER one_day
    WHEN held THEN 0.1
    ELSE (1 - 0.1 * count_if(held) OVER one_day)
        * market_cap / sum(market_cap) FILTER (NOT held) OVER one_day
END AS capped_weight
FROM members
WINDOW one_day AS (PARTITION BY full_date)
