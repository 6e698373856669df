-- The rows that a rebuild would add to, and remove from, the models of the loads before March 2024.
-- uses: sequenced_snapshots, earlier_fact, earlier_history
-- uses: dim_coin_latest, fct_prices, dim_coin_history
WITH earlier_coins AS (
    SELECT coin_id, last(coin_name ORDER BY seq) AS coin_name, last(symbol ORDER BY seq) AS symbol,
        min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
    FROM sequenced_snapshots
    WHERE loaded_at < TIMESTAMP '2024-03-01'
    GROUP BY coin_id
), differences (relation_name, full_date, is_missing) AS (
    SELECT 'dim_coin', NULL::DATE, true FROM (FROM dim_coin_latest EXCEPT FROM earlier_coins)
    UNION ALL
    SELECT 'dim_coin', NULL, false FROM (FROM earlier_coins EXCEPT FROM dim_coin_latest)
    UNION ALL
    SELECT DISTINCT 'dim_date', full_date, true
    FROM fct_prices ANTI JOIN earlier_fact USING (full_date)
    UNION ALL
    SELECT 'fct_prices', full_date, true FROM (FROM fct_prices EXCEPT FROM earlier_fact)
    UNION ALL
    SELECT 'fct_prices', full_date, false FROM (FROM earlier_fact EXCEPT FROM fct_prices)
    UNION ALL
    SELECT 'dim_coin_history', valid_from, true
    FROM (FROM dim_coin_history EXCEPT FROM earlier_history)
    UNION ALL
    SELECT 'dim_coin_history', valid_from, false
    FROM (FROM earlier_history EXCEPT FROM dim_coin_history)
)
SELECT relation_name, full_date, count(*) FILTER (is_missing) AS missing_rows,
    count(*) FILTER (NOT is_missing) AS outdated_rows
FROM differences
GROUP BY ALL
