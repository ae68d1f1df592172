-- Arrivals and departures between consecutive presence loads.
WITH loads AS (
  SELECT load_ts, lag(load_ts) OVER (ORDER BY load_ts) AS prev_load
  FROM (SELECT DISTINCT load_ts FROM presence)
), members AS (
  SELECT DISTINCT load_ts, lower(trim(name)) AS name_key FROM presence WHERE name IS NOT NULL
)
SELECT l.load_ts, m.name_key, 'arrival' AS change
FROM loads l JOIN members m ON m.load_ts = l.load_ts
WHERE l.prev_load IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM members p WHERE p.load_ts = l.prev_load AND p.name_key = m.name_key)
UNION ALL
SELECT l.load_ts, m.name_key, 'departure'
FROM loads l JOIN members m ON m.load_ts = l.prev_load
WHERE NOT EXISTS (SELECT 1 FROM members c WHERE c.load_ts = l.load_ts AND c.name_key = m.name_key)
