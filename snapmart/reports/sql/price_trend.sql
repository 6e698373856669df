-- Every price in time order, one series per name.
-- uses: snapshots
SELECT coin_name, row_number() OVER (
    PARTITION BY coin_name ORDER BY fetched_at, price_usd NULLS FIRST
) AS position, fetched_at, price_usd
FROM snapshots
