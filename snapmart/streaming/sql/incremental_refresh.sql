-- Once every batch has arrived, the history equals a full rebuild.
-- uses: dim_coin_history
SELECT * FROM dim_coin_history
