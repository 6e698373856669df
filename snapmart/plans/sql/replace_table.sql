-- A replaced coin dimension holds nothing of what it held before.
-- uses: dim_coin_latest
SELECT * FROM dim_coin_latest
