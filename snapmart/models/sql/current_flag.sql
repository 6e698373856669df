-- Each coin's one rank version that is still open.
-- uses: dim_coin_history
SELECT * FROM dim_coin_history QUALIFY valid_from = max(valid_from) OVER (PARTITION BY coin_id)
