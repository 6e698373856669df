-- One row per list, member and day with a move of 20% or more.
-- uses: snapshots, watchlist_members
SELECT watchlist_id, coin_id, snapshot_date, min(fetched_at) AS first_seen_at,
    last(price_change_24h ORDER BY abs(price_change_24h), price_change_24h) AS largest_change
FROM snapshots JOIN watchlist_members USING (coin_id)
WHERE isfinite(price_change_24h) AND abs(price_change_24h) >= 20
GROUP BY ALL
