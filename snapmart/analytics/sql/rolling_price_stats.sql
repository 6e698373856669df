-- Moving averages, trading range and volatility at every close.
-- uses: daily_returns
SELECT today.coin_id, today.full_date,
    avg(past.close_price) FILTER (today.full_date - past.full_date < 7) AS avg_7d,
    avg(past.close_price) AS avg_30d, max(past.close_price) AS high_30d,
    min(past.close_price) AS low_30d, count(*) AS closes_30d,
    stddev_samp(past.daily_return) AS volatility_30d
FROM daily_returns today
JOIN daily_returns past
    ON past.coin_id = today.coin_id AND today.full_date - past.full_date BETWEEN 0 AND 29
GROUP BY ALL
