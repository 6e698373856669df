-- The type-2 history of each coin's rank.
-- uses: validity_intervals
SELECT coin_id, market_cap_rank, valid_from, valid_to, is_current FROM validity_intervals
