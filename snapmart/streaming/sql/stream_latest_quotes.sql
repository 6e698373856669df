-- Each coin's newest quote once every batch has arrived.
-- uses: latest_snapshots
SELECT * FROM latest_snapshots WHERE coin_id IS NOT NULL
