-- The scorecard of each request's list and day.
-- uses: dated_requests, list_scorecards
SELECT request_id, full_date AS report_date, coalesce(coin_count, 0) AS coin_count,
    coalesce(total_market_cap, 0) AS total_market_cap, top_gainer, top_loser
FROM dated_requests LEFT JOIN list_scorecards USING (watchlist_id, full_date)
