-- Per presence load: listed name keys, matched to a roster name, lost, and matched share.
WITH loads AS (SELECT DISTINCT load_ts FROM presence),
members AS (SELECT DISTINCT load_ts, lower(trim(name)) AS name_key FROM presence WHERE name IS NOT NULL),
known AS (SELECT DISTINCT lower(trim(name)) AS name_key FROM people WHERE name IS NOT NULL),
per_load AS (
  SELECT m.load_ts, count(*) AS listed, count(k.name_key) AS matched
  FROM members m LEFT JOIN known k USING (name_key) GROUP BY m.load_ts
)
SELECT l.load_ts, coalesce(p.listed, 0) AS listed, coalesce(p.matched, 0) AS matched,
       coalesce(p.listed, 0) - coalesce(p.matched, 0) AS unmatched,
       CASE WHEN coalesce(p.listed, 0) > 0 THEN p.matched / p.listed END AS match_share
FROM loads l LEFT JOIN per_load p USING (load_ts)
