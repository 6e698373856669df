-- Every non-blank line of the landed files, with the reason why it is bad, if it is.
WITH split AS (
    SELECT file_name, generate_subscripts(lines, 1) AS line_no,
        regexp_replace(unnest(lines), '\r$', '') AS line_text
    FROM (SELECT file_name, string_split(body, chr(10)) AS lines FROM landing_files)
), parsed AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text END AS record
    FROM split
    WHERE regexp_matches(line_text, '\S')
), timed AS (
    SELECT *, CASE
        WHEN regexp_full_match(
            record ->> 'fetched_at', '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-]\d\d(:?\d\d)?)'
        ) THEN make_timestamp(epoch_us(TRY_CAST(record ->> 'fetched_at' AS TIMESTAMPTZ)))
    END AS fetched_at
    FROM parsed
)
SELECT *, CASE
    WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
    WHEN NOT (
        list_has_all(['NULL', 'BIGINT', 'UBIGINT'], json_type(record, ['market_cap_rank']))
        AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], json_type(record, [
            'price_usd', 'market_cap', 'volume_24h', 'price_change_24h'
        ]))
        AND ((record ->> 'fetched_at') IS NULL OR fetched_at IS NOT NULL)
    ) THEN 'bad_value'
END AS reason
FROM timed
