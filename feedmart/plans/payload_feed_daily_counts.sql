-- Responses per feed and UTC day, usable and failed.
WITH r AS (
  SELECT DISTINCT feed, fetch_id, page_no, fetched_at,
         coalesce(status IS NOT NULL AND status < 400 AND body IS NOT NULL AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false) AS ok
  FROM payloads
)
SELECT feed, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT fetch_id) AS fetches,
       count(*) AS responses, count(*) FILTER (WHERE ok) AS usable, count(*) FILTER (WHERE NOT ok) AS failed
FROM r GROUP BY 1, 2
