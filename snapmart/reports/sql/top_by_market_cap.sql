-- The newest day's 100 largest coins.
-- uses: latest_date_rows
SELECT row_number() OVER (
    ORDER BY nullif(market_cap, 'NaN') DESC NULLS LAST, coin_id NULLS FIRST
) AS position, *
FROM latest_date_rows
QUALIFY position <= 100
