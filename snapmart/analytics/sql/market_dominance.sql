-- How concentrated the market is on each day.
-- uses: market_caps
WITH shares AS (
    SELECT *, sum(market_cap) OVER (PARTITION BY full_date) AS whole,
        sum(market_cap) OVER (PARTITION BY full_date ORDER BY place) AS reached
    FROM market_caps
)
SELECT full_date, count(*) AS coin_count, arg_min(coin_id, place) AS leader_id,
    arg_min(market_cap / whole, place) AS leader_share,
    sum(market_cap / whole) FILTER (place <= 10) AS top_10_share,
    sum(pow(market_cap / whole, 2)) AS concentration,
    min(place) FILTER (10 * reached >= 9 * whole) AS coins_for_90_percent
FROM shares
GROUP BY full_date
