-- One row per element of the people list of usable presence responses.
SELECT fetch_id, json_extract_string(e, '$.name') AS NAME, json_extract_string(e, '$.craft') AS CRAFT, fetched_at
FROM (
  SELECT fetch_id, fetched_at, unnest(CAST(json_extract(body, '$.people') AS JSON[])) AS e
  FROM payloads
  WHERE feed = 'presence' AND status < 400
    AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.people') = 'ARRAY'
             ELSE false END
)
