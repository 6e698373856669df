-- Each model's calls, usable and cut-off answers, and billed tokens per day.
-- uses: commentary_append
WITH calls AS (
    SELECT DISTINCT reply_id, model, make_timestamp(epoch_us(received_at))::DATE AS call_date,
        json_extract(CASE WHEN json_valid(body) THEN body END, '$.usage') AS usage
    FROM model_replies
)
SELECT calls.model, call_date, count(*) AS call_count, count(commentary) AS answer_count,
    count(*) FILTER (cut_short) AS cut_short_count,
    coalesce(sum((usage ->> 'prompt_tokens')::BIGINT), 0)::BIGINT AS prompt_tokens,
    coalesce(sum((usage ->> 'completion_tokens')::BIGINT), 0)::BIGINT AS completion_tokens
FROM calls LEFT JOIN commentary_append USING (reply_id)
GROUP BY ALL
