-- How many coins went from each rank band to each other between the ends of two months.
-- uses: fct_prices
WITH bands AS (
    SELECT coin_id, date_trunc('month', full_date)::DATE AS month_start, CASE
        WHEN market_cap_rank IS NULL THEN 'unranked'
        WHEN market_cap_rank <= 10 THEN 'top_10'
        WHEN market_cap_rank <= 100 THEN 'top_100'
        WHEN market_cap_rank <= 1000 THEN 'top_1000'
        ELSE 'tail'
    END AS band
    FROM fct_prices
    WHERE coin_id IS NOT NULL
    QUALIFY full_date = max(full_date) OVER (PARTITION BY coin_id, month_start)
), earlier AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM bands
), counted AS (
    SELECT month_start, coalesce(earlier.band, 'absent') AS from_band,
        coalesce(bands.band, 'absent') AS to_band, count(*) AS coin_count
    FROM earlier FULL JOIN bands USING (coin_id, month_start)
    GROUP BY ALL
)
SELECT *, coin_count / sum(coin_count) OVER (PARTITION BY month_start, from_band) AS share
FROM counted
WHERE month_start > (SELECT min(full_date) FROM fct_prices)
    AND month_start <= (SELECT max(full_date) FROM fct_prices)
