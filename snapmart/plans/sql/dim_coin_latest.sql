-- Each coin's newest name and symbol, and when it was first and last seen.
-- uses: sequenced_snapshots
SELECT coin_id, last(coin_name ORDER BY seq) AS coin_name, last(symbol ORDER BY seq) AS symbol,
    min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM sequenced_snapshots
GROUP BY coin_id
