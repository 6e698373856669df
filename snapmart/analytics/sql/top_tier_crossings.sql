-- The days on which a coin entered or left the top 10 or the top 100.
-- uses: fct_prices
WITH steps AS (
    SELECT *, lag(market_cap_rank) OVER (PARTITION BY coin_id ORDER BY full_date) AS previous_rank
    FROM fct_prices
    WHERE coin_id IS NOT NULL AND market_cap_rank IS NOT NULL
)
SELECT coin_id, full_date, tier, if(market_cap_rank <= tier, 'entered', 'left') AS crossing,
    previous_rank, market_cap_rank
FROM (SELECT *, unnest([10, 100])::BIGINT AS tier FROM steps)
WHERE (market_cap_rank <= tier) <> (previous_rank <= tier)
