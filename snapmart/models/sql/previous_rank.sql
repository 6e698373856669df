-- Each rank version beside the rank of the version before it.
-- uses: dim_coin_history
SELECT this.*, earlier.market_cap_rank AS previous_rank
FROM dim_coin_history this
LEFT JOIN dim_coin_history earlier
    ON earlier.coin_id IS NOT DISTINCT FROM this.coin_id AND earlier.valid_to = this.valid_from
