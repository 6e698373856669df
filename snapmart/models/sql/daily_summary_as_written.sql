-- The newest day's coins, once per label that they ever had; later labels repeat the current rank.
-- uses: attach_current_version, latest_date, dim_coin
SELECT coin_id, coin_name, symbol, full_date, price_usd, market_cap, market_cap_rank,
    price_change_24h, rank_changed_on,
    CASE WHEN row_number() OVER labels > 1 THEN current_rank END AS previous_rank
FROM attach_current_version JOIN latest_date USING (full_date) JOIN dim_coin USING (coin_id)
WINDOW labels AS (PARTITION BY coin_id ORDER BY coin_name NULLS FIRST, symbol NULLS FIRST)
