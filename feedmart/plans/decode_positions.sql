-- Typed fixes from usable positions responses; any missing or spoiled field drops the response.
WITH usable AS (
  SELECT fetch_id, body, fetched_at FROM payloads
  WHERE feed = 'positions' AND status < 400
    AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), fields AS (
  SELECT fetch_id, fetched_at,
         CASE WHEN json_type(body, '$.iss_position.latitude') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(body, '$.iss_position.latitude') AS DOUBLE) END AS lat,
         CASE WHEN json_type(body, '$.iss_position.longitude') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(body, '$.iss_position.longitude') AS DOUBLE) END AS lon,
         CASE WHEN json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(body, '$.timestamp') AS BIGINT)
              WHEN json_type(body, '$.timestamp') = 'DOUBLE'
                THEN CAST(trunc(CAST(json_extract_string(body, '$.timestamp') AS DOUBLE)) AS BIGINT)
              WHEN json_type(body, '$.timestamp') = 'VARCHAR'
                   AND regexp_matches(json_extract_string(body, '$.timestamp'), '^\s*[+-]?[0-9]+\s*$')
                THEN TRY_CAST(trim(json_extract_string(body, '$.timestamp')) AS BIGINT) END AS secs
  FROM usable
)
SELECT fetch_id, lat AS LATITUDE, lon AS LONGITUDE, to_timestamp(secs) AS API_TIMESTAMP, fetched_at
FROM fields
WHERE lat IS NOT NULL AND lon IS NOT NULL AND secs IS NOT NULL AND isfinite(lat) AND isfinite(lon)
