-- Outcome of loading every configured feed once into empty raw tables.
WITH people AS ({decode_people_pages}),
newest_people AS (SELECT fetch_id FROM people ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1),
outcome(feed, n, complete) AS (
  SELECT 'positions', (SELECT count(*) FROM ({decode_positions})), true
  UNION ALL SELECT 'media', (SELECT count(*) FROM ({ingest_media_payloads})), true
  UNION ALL SELECT 'presence', (SELECT count(*) FROM ({ingest_presence_payloads})), true
  UNION ALL SELECT 'people', (SELECT count(*) FROM people WHERE fetch_id = (SELECT fetch_id FROM newest_people)),
                   coalesce((SELECT complete FROM ({people_fetch_completeness}) c
                             WHERE c.fetch_id = (SELECT fetch_id FROM newest_people)), true)
)
SELECT s.feed, s.raw_table,
       CASE WHEN o.n = 0 THEN 'unchanged' WHEN s.write_mode = 'append' THEN 'appended' ELSE 'replaced' END AS action,
       o.n AS rows_written, s.marts AS marts_rebuilt, o.complete
FROM feed_specs s JOIN outcome o USING (feed)
