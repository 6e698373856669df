-- The last quote of each request's coin that had been fetched and loaded by then.
-- uses: dated_requests, sequenced_snapshots
WITH seen AS (
    SELECT request_id, request.coin_id, requested_at, max(seq) AS seq
    FROM dated_requests request
    LEFT JOIN sequenced_snapshots quote
        ON quote.coin_id = request.coin_id
        AND fetched_at <= requested_at AND loaded_at <= requested_at
    GROUP BY ALL
)
SELECT request_id, seen.coin_id, requested_at, fetched_at, price_usd, market_cap_rank
FROM seen LEFT JOIN sequenced_snapshots USING (seq)
