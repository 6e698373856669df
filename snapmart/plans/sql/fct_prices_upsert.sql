-- The whole fact table, with what the loads from March 2024 on did to each row.
-- uses: fct_prices, earlier_fact
SELECT merged.*, CASE
    WHEN earlier.full_date IS NULL THEN 'inserted'
    WHEN earlier IS DISTINCT FROM merged THEN 'updated'
    ELSE 'unchanged'
END AS merge_action
FROM fct_prices merged
LEFT JOIN earlier_fact earlier
    ON earlier.coin_id IS NOT DISTINCT FROM merged.coin_id AND earlier.full_date = merged.full_date
