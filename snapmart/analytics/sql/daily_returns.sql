-- Each close's return over the calendar day before.
-- uses: closes
SELECT today.coin_id, today.full_date, today.close_price, yesterday.close_price AS previous_close,
    today.close_price / yesterday.close_price - 1 AS daily_return
FROM closes today
LEFT JOIN closes yesterday
    ON yesterday.coin_id = today.coin_id AND yesterday.full_date = today.full_date - 1
