-- The ids that are connected by chains of shared names and symbols.
-- uses: dim_coin
WITH RECURSIVE links AS (
    SELECT a.coin_id AS reached, b.coin_id AS onward
    FROM dim_coin a JOIN dim_coin b USING (coin_name, symbol)
    WHERE coin_name <> '' AND symbol <> '' AND a.coin_id <> b.coin_id
), chains AS (
    SELECT coin_id, coin_id AS reached FROM dim_coin WHERE coin_id IS NOT NULL
    UNION
    SELECT coin_id, onward FROM chains JOIN links USING (reached)
)
SELECT coin_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size
FROM chains
GROUP BY coin_id
