-- Each page of a hundred ids of each list, with the last response recorded for it.
-- uses: watchlist_members
WITH pages AS (
    SELECT watchlist_id, unnest(generate_series(1, (count(*) + 99) // 100))::INT AS page,
        100 AS per_page
    FROM watchlist_members
    GROUP BY watchlist_id
), recorded AS (
    FROM feed_responses
    QUALIFY 1 = row_number() OVER (
        PARTITION BY watchlist_id, per_page, page ORDER BY received_at DESC, response_id DESC
    )
)
SELECT watchlist_id, page, per_page, make_timestamp(epoch_us(received_at)) AS received_at,
    http_status, body
FROM pages LEFT JOIN recorded USING (watchlist_id, page, per_page)
