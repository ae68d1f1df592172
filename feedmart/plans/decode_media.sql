-- One media record per usable media response; missing keys give NULL.
SELECT fetch_id,
       json_extract_string(body, '$.copyright') AS COPYRIGHT,
       CAST(json_extract_string(body, '$.date') AS TIMESTAMPTZ) AS APOD_DATE,
       json_extract_string(body, '$.explanation') AS EXPLANATION,
       json_extract_string(body, '$.hdurl') AS HD_URL,
       json_extract_string(body, '$.media_type') AS MEDIA_TYPE,
       json_extract_string(body, '$.service_version') AS SERVICE_VERSION,
       json_extract_string(body, '$.title') AS TITLE,
       json_extract_string(body, '$.url') AS URL,
       fetched_at
FROM payloads
WHERE feed = 'media' AND status < 400
  AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
