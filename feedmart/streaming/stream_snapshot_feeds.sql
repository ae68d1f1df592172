-- Fetch held by each snapshot once every response has landed: the newest fetch with any record.
WITH m AS ({decode_media}), p AS ({decode_presence}), pp AS ({decode_people_pages}),
tops AS (
  SELECT 'media' AS feed, fetch_id, fetched_at FROM (SELECT * FROM m ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1)
  UNION ALL SELECT 'presence', fetch_id, fetched_at FROM (SELECT * FROM p ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1)
  UNION ALL SELECT 'people', fetch_id, fetched_at FROM (SELECT * FROM pp ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1)
)
SELECT t.feed, t.fetch_id, t.fetched_at,
       CASE t.feed WHEN 'media' THEN (SELECT count(*) FROM m WHERE m.fetch_id = t.fetch_id)
                   WHEN 'presence' THEN (SELECT count(*) FROM p WHERE p.fetch_id = t.fetch_id)
                   ELSE (SELECT count(*) FROM pp WHERE pp.fetch_id = t.fetch_id) END AS row_count
FROM tops t
