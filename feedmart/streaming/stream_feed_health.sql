-- Hourly usable and failed responses per feed once every response has landed.
WITH r AS (
  SELECT DISTINCT ON (fetch_id, page_no) feed, fetched_at,
         coalesce(status < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END,
                  false) AS ok
  FROM payloads
)
SELECT feed, date_trunc('hour', fetched_at) AS window_start, count(*) AS responses,
       count(*) FILTER (WHERE ok) AS usable, count(*) FILTER (WHERE NOT ok) AS failed
FROM r GROUP BY 1, 2
