-- Rows that each fetch gives, what that does to the feed's table, and when the next snapshot follows.
WITH written AS (
  SELECT 'positions' AS feed, fetch_id, count(*) AS n FROM ({decode_positions}) a GROUP BY fetch_id
  UNION ALL SELECT 'media', fetch_id, count(*) FROM ({decode_media}) b GROUP BY fetch_id
  UNION ALL SELECT 'presence', fetch_id, count(*) FROM ({decode_presence}) c GROUP BY fetch_id
  UNION ALL SELECT 'people', fetch_id, count(*) FROM ({decode_people_pages}) d GROUP BY fetch_id
), fetches AS (
  SELECT p.feed, p.fetch_id, max(p.fetched_at) AS fetched_at, coalesce(max(w.n), 0) AS rows_written,
         CASE WHEN max(w.n) IS NULL THEN 'unchanged' WHEN max(s.write_mode) = 'append' THEN 'appended' ELSE 'replaced' END AS action
  FROM payloads p JOIN feed_specs s ON s.feed = p.feed LEFT JOIN written w ON w.feed = p.feed AND w.fetch_id = p.fetch_id
  GROUP BY p.feed, p.fetch_id
)
SELECT f.feed, f.fetch_id, f.fetched_at, f.action, f.rows_written, c.complete,
       CASE WHEN f.action = 'replaced'
            THEN lead(f.fetched_at) OVER (PARTITION BY f.feed, f.action ORDER BY f.fetched_at, f.fetch_id) END AS replaced_at
FROM fetches f LEFT JOIN ({people_fetch_completeness}) c ON f.feed = 'people' AND c.fetch_id = f.fetch_id
