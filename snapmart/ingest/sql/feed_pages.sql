-- Every feed response with its parsed records, its verdict and the outcome of its run.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM feed_responses
), judged AS (
    SELECT *, json_extract(document, '$[*]') AS records, CASE
        WHEN http_status IS NULL THEN 'no_response'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN document IS NULL THEN 'not_json'
        WHEN json_type(document) <> 'ARRAY' THEN 'not_array'
        WHEN len(list_filter(json_extract(document, '$[*]'), lambda record: NOT (
            json_type(record) = 'OBJECT'
            AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'], json_type(record, ['market_cap_rank']))
            AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], json_type(record, [
                'current_price', 'market_cap', 'total_volume', 'price_change_percentage_24h'
            ]))
        ))) > 0 THEN 'bad_record'
        ELSE 'ok'
    END AS verdict
    FROM parsed
)
SELECT *, bool_and(verdict = 'ok') OVER run AS run_loads,
    make_timestamp(max(epoch_us(received_at)) OVER run) AS run_stamp
FROM judged
WINDOW run AS (PARTITION BY run_id)
