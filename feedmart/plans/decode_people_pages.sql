-- People records of the read pages of each fetch.
WITH recs AS (
  SELECT fetch_id, page_no, fetched_at, unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS r
  FROM ({_people_page_flags}) f
  WHERE is_read AND json_type(body, '$.results') = 'ARRAY'
)
SELECT fetch_id, page_no,
       TRY_CAST(json_extract_string(r, '$.id') AS BIGINT) AS ID,
       json_extract_string(r, '$.url') AS URL,
       json_extract_string(r, '$.name') AS NAME,
       CASE WHEN json_type(r, '$.status') <> 'NULL' THEN CAST(json_extract(r, '$.status') AS VARCHAR) END AS STATUS,
       CASE WHEN json_type(r, '$.type') <> 'NULL' THEN CAST(json_extract(r, '$.type') AS VARCHAR) END AS TYPE,
       TRY_CAST(json_extract_string(r, '$.in_space') AS BOOLEAN) AS IN_SPACE,
       json_extract_string(r, '$.time_in_space') AS TIME_IN_SPACE,
       json_extract_string(r, '$.eva_time') AS EVA_TIME,
       TRY_CAST(json_extract_string(r, '$.age') AS BIGINT) AS AGE,
       TRY_CAST(json_extract_string(r, '$.date_of_birth') AS DATE) AS DATE_OF_BIRTH,
       TRY_CAST(json_extract_string(r, '$.date_of_death') AS DATE) AS DATE_OF_DEATH,
       json_extract_string(r, '$.nationality') AS NATIONALITY,
       json_extract_string(r, '$.bio') AS BIO,
       json_extract_string(r, '$.twitter') AS TWITTER,
       json_extract_string(r, '$.instagram') AS INSTAGRAM,
       json_extract_string(r, '$.wiki') AS WIKI,
       CASE WHEN json_type(r, '$.agency') <> 'NULL' THEN CAST(json_extract(r, '$.agency') AS VARCHAR) END AS AGENCY,
       json_extract_string(r, '$.profile_image') AS PROFILE_IMAGE,
       json_extract_string(r, '$.profile_image_thumbnail') AS PROFILE_IMAGE_THUMBNAIL,
       TRY_CAST(json_extract_string(r, '$.flights_count') AS BIGINT) AS FLIGHTS_COUNT,
       TRY_CAST(json_extract_string(r, '$.landings_count') AS BIGINT) AS LANDINGS_COUNT,
       TRY_CAST(json_extract_string(r, '$.spacewalks_count') AS BIGINT) AS SPACEWALKS_COUNT,
       TRY_CAST(json_extract_string(r, '$.last_flight') AS TIMESTAMPTZ) AS LAST_FLIGHT,
       TRY_CAST(json_extract_string(r, '$.first_flight') AS TIMESTAMPTZ) AS FIRST_FLIGHT,
       fetched_at
FROM recs
