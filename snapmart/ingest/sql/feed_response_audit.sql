-- Each response's verdict and number of records, and whether its whole run loads.
-- uses: feed_pages
SELECT response_id, run_id, verdict, if(verdict = 'ok', len(records), NULL) AS record_count,
    run_loads
FROM feed_pages
