-- Each day's feed runs, the rows that they loaded and lost, and their bad pages by fault.
-- uses: feed_pages
SELECT run_stamp::DATE AS snapshot_date, count(DISTINCT run_id) AS run_count,
    count(DISTINCT run_id) FILTER (NOT run_loads) AS rejected_runs,
    sum(if(run_loads, len(records), 0))::BIGINT AS rows_loaded,
    sum(if(verdict = 'ok' AND NOT run_loads, len(records), 0))::BIGINT AS rows_lost,
    count(*) FILTER (verdict = 'no_response') AS no_response,
    count(*) FILTER (verdict = 'http_error') AS http_error,
    count(*) FILTER (verdict = 'not_json') AS not_json,
    count(*) FILTER (verdict = 'not_array') AS not_array,
    count(*) FILTER (verdict = 'bad_record') AS bad_record
FROM feed_pages
GROUP BY ALL
