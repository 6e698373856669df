-- The tickers that several coins last used, with the largest of those coins.
-- uses: latest_snapshots
WITH tickers AS (
    SELECT coin_id, market_cap, translate(
        trim(symbol, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS ticker
    FROM latest_snapshots
    WHERE coin_id IS NOT NULL
)
SELECT ticker, count(*) OVER (PARTITION BY ticker) AS coin_count, coin_id AS leading_coin_id,
    market_cap AS leading_market_cap
FROM tickers
WHERE ticker <> ''
QUALIFY coin_count > 1 AND row_number() OVER (
    PARTITION BY ticker ORDER BY nullif(market_cap, 'NaN') DESC NULLS LAST, coin_id
) = 1
