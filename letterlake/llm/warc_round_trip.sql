WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER copies AS first_page,
           rank() OVER (copies ORDER BY page_id NULLS LAST, url NULLS FIRST) > 1 AND payload_bytes >= 100 AS revisits
    FROM pages
    WINDOW copies AS (PARTITION BY coalesce(html, ''))
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN first_page END AS refers_to
FROM payloads
