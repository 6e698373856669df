-- The rank version that each request's coin had on the chosen day.
-- uses: dated_requests, dim_coin_history
SELECT request_id, request.coin_id, full_date AS as_of_date, market_cap_rank, valid_from, valid_to
FROM dated_requests request
LEFT JOIN dim_coin_history version
    ON version.coin_id = request.coin_id
    AND valid_from <= full_date AND full_date < coalesce(valid_to, DATE 'infinity')
