-- How many coins rose and fell each day, their median change and the running net.
-- uses: fct_prices
WITH changes AS (
    SELECT full_date,
        if(coin_id IS NOT NULL AND isfinite(price_change_24h), price_change_24h, NULL) AS change
    FROM fct_prices
), days AS (
    SELECT full_date, count(*) FILTER (change > 0) AS advancers,
        count(*) FILTER (change < 0) AS decliners, count(*) FILTER (change = 0) AS unchanged,
        median(change) AS median_change
    FROM changes
    GROUP BY full_date
)
SELECT *, (sum(advancers - decliners) OVER (ORDER BY full_date))::BIGINT AS advance_decline_line
FROM days
