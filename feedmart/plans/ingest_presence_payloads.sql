-- Presence snapshot after a load: the people of the newest fetch that lists anyone.
WITH d AS ({decode_presence}),
top AS (SELECT fetch_id FROM d ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1)
SELECT NAME, CRAFT, fetched_at AS LOAD_TS FROM d WHERE fetch_id = (SELECT fetch_id FROM top)
