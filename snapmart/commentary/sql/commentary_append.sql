-- The text of the first choice of each successful, complete reply.
WITH choices AS (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.choices[0]') AS choice
    FROM model_replies
    WHERE http_status = 200
)
SELECT DISTINCT reply_id, watchlist_id, snapshot_date, model,
    choice ->> '$.message.content' AS commentary,
    (choice ->> 'finish_reason') IS NOT DISTINCT FROM 'length' AS cut_short,
    make_timestamp(epoch_us(received_at)) AS generated_at
FROM choices
WHERE json_type(choice, '$.message.content') = 'VARCHAR'
