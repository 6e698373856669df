-- The rank versions that the loads from March 2024 on insert, update and delete.
-- uses: dim_coin_history, earlier_history
WITH earlier AS (FROM earlier_history)
SELECT changed.*, if(earlier.valid_from IS NULL, 'inserted', 'updated') AS merge_action
FROM (FROM dim_coin_history EXCEPT FROM earlier) changed
LEFT JOIN earlier
    ON earlier.coin_id IS NOT DISTINCT FROM changed.coin_id
    AND earlier.valid_from = changed.valid_from
UNION ALL
SELECT earlier.*, 'deleted'
FROM earlier
ANTI JOIN dim_coin_history kept
    ON kept.coin_id IS NOT DISTINCT FROM earlier.coin_id AND kept.valid_from = earlier.valid_from
