-- Versions of each coin's name and symbol, to the instant.
-- uses: snapshots
WITH instants AS (
    SELECT coin_id, coin_name, symbol, fetched_at
    FROM snapshots
    WHERE coin_id IS NOT NULL AND coin_name IS NOT NULL AND symbol IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY coin_id, fetched_at ORDER BY coin_name DESC, symbol DESC
    ) = 1
), openers AS (
    SELECT * FROM instants
    QUALIFY [coin_name, symbol] IS DISTINCT FROM
        lag([coin_name, symbol]) OVER (PARTITION BY coin_id ORDER BY fetched_at)
)
SELECT coin_id, coin_name, symbol, fetched_at AS valid_from,
    lead(fetched_at) OVER coin AS valid_to, lead(fetched_at) OVER coin IS NULL AS is_current
FROM openers
WINDOW coin AS (PARTITION BY coin_id ORDER BY fetched_at)
