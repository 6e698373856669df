-- The newest day's coins, with the date of their last rank change and the rank before it.
-- uses: latest_per_day, latest_date, previous_rank
SELECT coin_id, coin_name, symbol, full_date, price_usd, market_cap, quote.market_cap_rank,
    price_change_24h, valid_from AS rank_changed_on, version.previous_rank
FROM latest_per_day quote
JOIN latest_date USING (full_date)
JOIN previous_rank version USING (coin_id)
WHERE is_current
