-- Media snapshot after a load: the rows of the newest fetch that decodes to a record.
WITH d AS ({decode_media}),
top AS (SELECT fetch_id FROM d ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1)
SELECT COPYRIGHT, APOD_DATE, EXPLANATION, HD_URL, MEDIA_TYPE, SERVICE_VERSION, TITLE, URL, fetched_at AS LOAD_TS
FROM d WHERE fetch_id = (SELECT fetch_id FROM top)
