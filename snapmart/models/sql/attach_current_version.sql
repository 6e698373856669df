-- Every fact row with the rank that its coin holds now, and since when.
-- uses: fct_prices, current_flag
SELECT fct_prices.*, current_flag.market_cap_rank AS current_rank, valid_from AS rank_changed_on
FROM fct_prices LEFT JOIN current_flag USING (coin_id)
