-- Every step from one rank version to the next.
-- uses: dim_coin_history
SELECT later.coin_id, later.valid_from AS moved_on, earlier.market_cap_rank AS previous_rank,
    later.market_cap_rank, earlier.market_cap_rank - later.market_cap_rank AS places_gained,
    later.valid_from - earlier.valid_from AS days_held
FROM dim_coin_history later
JOIN dim_coin_history earlier
    ON earlier.coin_id = later.coin_id AND earlier.valid_to = later.valid_from
