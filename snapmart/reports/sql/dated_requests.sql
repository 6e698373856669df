-- Each distinct dashboard request, with the day that it shows.
-- uses: latest_date
SELECT DISTINCT request_id, make_timestamp(epoch_us(requested_at)) AS requested_at, watchlist_id,
    coin_id, coalesce(selected_date, (FROM latest_date)) AS full_date
FROM report_requests
