-- The snapshots, with a number that grows along the order that decides which one is last.
-- uses: snapshots
SELECT *, row_number() OVER (
    ORDER BY fetched_at, coin_name NULLS FIRST, symbol NULLS FIRST, price_usd NULLS FIRST,
        market_cap NULLS FIRST, market_cap_rank NULLS FIRST, volume_24h NULLS FIRST,
        price_change_24h NULLS FIRST
) AS seq
FROM snapshots
