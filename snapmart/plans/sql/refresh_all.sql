-- The size, number of coins and span of dates of each model.
-- uses: dim_coin_latest, dim_date, fct_prices, dim_coin_history, daily_summary
SELECT 'dim_coin' AS relation_name, count(*) AS row_count, count(DISTINCT coin_id) AS coin_count,
    NULL::DATE AS first_date, NULL::DATE AS last_date
FROM dim_coin_latest
UNION ALL
SELECT 'dim_date', count(*), NULL, min(full_date), max(full_date) FROM dim_date
UNION ALL
SELECT 'fct_prices', count(*), count(DISTINCT coin_id), min(full_date), max(full_date)
FROM fct_prices
UNION ALL
SELECT 'dim_coin_history', count(*), count(DISTINCT coin_id), min(valid_from), max(valid_from)
FROM dim_coin_history
UNION ALL
SELECT 'daily_summary', count(*), count(DISTINCT coin_id), min(full_date), max(full_date)
FROM daily_summary
