-- Landed responses that yield no record, with the first reason that applies.
WITH base AS (
  SELECT fetch_id, page_no, feed, status, body, fetched_at,
         CASE WHEN status IS NULL THEN 'transport'
              WHEN status >= 400 THEN 'http_status'
              WHEN body IS NULL OR NOT json_valid(body) THEN 'invalid_json'
              WHEN json_type(body) <> 'OBJECT' THEN 'invalid_json' END AS generic
  FROM payloads
), decoded AS (SELECT DISTINCT fetch_id FROM ({decode_positions}) d),
others AS (
  SELECT fetch_id, page_no, feed, status, fetched_at,
         coalesce(generic,
                  CASE WHEN feed = 'positions' AND fetch_id NOT IN (SELECT fetch_id FROM decoded) THEN 'bad_fields' END,
                  CASE WHEN feed = 'presence'
                            AND (coalesce(json_type(body, '$.people'), 'NULL') <> 'ARRAY'
                                 OR json_array_length(body, '$.people') = 0) THEN 'no_records' END) AS reason
  FROM base WHERE feed <> 'people'
), people AS (
  SELECT b.fetch_id, b.page_no, b.feed, b.status, b.fetched_at,
         coalesce(b.generic,
                  CASE WHEN f.results_null THEN 'bad_fields' END,
                  CASE WHEN NOT f.is_read THEN 'after_stop' END,
                  CASE WHEN f.n_records = 0 THEN 'no_records' END) AS reason
  FROM base b JOIN ({_people_page_flags}) f USING (fetch_id, page_no)
  WHERE b.feed = 'people'
)
SELECT * FROM others WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM people WHERE reason IS NOT NULL
