-- Each coin's last snapshot of the newest day.
-- uses: latest_per_day, latest_date
SELECT * RENAME (full_date AS snapshot_date)
FROM latest_per_day
WHERE full_date = (FROM latest_date)
