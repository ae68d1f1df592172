-- People snapshot after a load: the records of the newest fetch that yields any.
WITH d AS ({decode_people_pages}),
top AS (SELECT fetch_id FROM d ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1)
SELECT * EXCLUDE (fetch_id, page_no, fetched_at), fetched_at AS LOAD_TS
FROM d WHERE fetch_id = (SELECT fetch_id FROM top)
