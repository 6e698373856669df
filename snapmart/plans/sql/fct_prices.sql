-- The measures of each coin's last snapshot of each day.
-- uses: latest_per_day
SELECT coin_id, full_date, price_usd, market_cap, market_cap_rank, volume_24h, price_change_24h
FROM latest_per_day
