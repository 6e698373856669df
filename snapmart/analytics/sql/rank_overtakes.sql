-- The pairs of coins in the top 100 that swapped order since the day before.
-- uses: fct_prices
WITH moves AS (
    SELECT today.*, yesterday.market_cap_rank AS earlier_rank
    FROM fct_prices today
    JOIN fct_prices yesterday
        ON yesterday.coin_id = today.coin_id AND yesterday.full_date = today.full_date - 1
    WHERE today.market_cap_rank <= 100
)
SELECT full_date, ahead.coin_id, behind.coin_id AS overtaken_id, ahead.market_cap_rank,
    behind.market_cap_rank AS overtaken_rank
FROM moves ahead JOIN moves behind USING (full_date)
WHERE ahead.market_cap_rank < behind.market_cap_rank AND ahead.earlier_rank > behind.earlier_rank
