-- Which page holds each payload, and which pages revisit it.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS holder
    FROM pages
)
SELECT page_id, payload_bytes, if(page_id = holder, 'response', 'revisit') AS record_type,
       nullif(holder, page_id) AS refers_to
FROM payloads
