-- One row per list and coin.
SELECT DISTINCT watchlist_id, trim(entry, ' ') AS coin_id
FROM (SELECT watchlist_id, unnest(string_split(coin_ids, ',')) AS entry FROM watchlists)
WHERE trim(entry, ' ') <> ''
