-- Every id, name and symbol combination ever seen.
SELECT coin_id, coin_name, symbol FROM coin_snapshots GROUP BY ALL
