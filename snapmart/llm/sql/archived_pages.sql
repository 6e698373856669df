-- Equal payloads of at least 100 bytes revisit the page with the smallest id.
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisit THEN first_page END AS refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           min(page_id) OVER (PARTITION BY payload) AS first_page,
           payload_bytes >= 100 AND page_id > first_page AS revisit
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
