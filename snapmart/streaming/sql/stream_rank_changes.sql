-- The snapshots that were their coin's newest on arrival and changed its rank.
-- uses: snapshots
WITH fresh AS (
    SELECT * FROM snapshots
    WHERE coin_id IS NOT NULL AND market_cap_rank IS NOT NULL
    QUALIFY coalesce(fetched_at > max(fetched_at) OVER (
        PARTITION BY coin_id ORDER BY loaded_at, fetched_at, market_cap_rank
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT coin_id, fetched_at, loaded_at,
    lag(market_cap_rank) OVER (PARTITION BY coin_id ORDER BY fetched_at) AS previous_rank,
    market_cap_rank
FROM fresh
QUALIFY previous_rank <> market_cap_rank
