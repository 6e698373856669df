-- Volume and mean market cap by coin and month, by month, by year and overall.
-- uses: attach_attributes, dim_date
SELECT
    CASE grouping(year, month, coin_id)
        WHEN 0 THEN 'coin_month' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all'
    END AS rollup_level,
    coin_id, coin_name, year, month, count(*) AS coin_days, count(DISTINCT coin_id) AS coin_count,
    sum(volume_24h) FILTER (isfinite(volume_24h)) AS total_volume,
    avg(market_cap) FILTER (isfinite(market_cap)) AS avg_market_cap
FROM attach_attributes JOIN dim_date USING (full_date)
GROUP BY GROUPING SETS ((year, month, coin_id, coin_name), (year, month), (year), ())
HAVING count(*) > 0
