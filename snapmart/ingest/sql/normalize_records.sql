-- The coins of every good page, under the raw table's column names.
-- uses: parse_payloads
SELECT * RENAME (
    id AS coin_id, name AS coin_name, current_price AS price_usd, total_volume AS volume_24h,
    price_change_percentage_24h AS price_change_24h
)
FROM parse_payloads
