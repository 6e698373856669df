-- The size, total market cap, top gainer and top loser of every list on every day.
-- uses: watchlist_members, fct_prices
SELECT watchlist_id, full_date, count(*) AS coin_count,
    sum(nullif(market_cap, 'NaN')) AS total_market_cap,
    first(coin_id ORDER BY price_change_24h DESC, coin_id)
        FILTER (NOT isnan(price_change_24h)) AS top_gainer,
    first(coin_id ORDER BY price_change_24h, coin_id)
        FILTER (NOT isnan(price_change_24h)) AS top_loser
FROM watchlist_members JOIN fct_prices USING (coin_id)
GROUP BY ALL
