-- Usable when status < 400 and the body is one JSON object.
SELECT fetch_id, page_no, feed, status, fetched_at,
       coalesce(status IS NOT NULL AND status < 400 AND body IS NOT NULL AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false) AS ok
FROM payloads
