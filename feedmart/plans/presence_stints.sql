-- Maximal runs of consecutive loads listing each name key.
WITH loads AS (
  SELECT load_ts, row_number() OVER (ORDER BY load_ts) AS load_no FROM (SELECT DISTINCT load_ts FROM presence)
), members AS (
  SELECT DISTINCT m.name_key, l.load_ts, l.load_no
  FROM (SELECT lower(trim(name)) AS name_key, load_ts FROM presence WHERE name IS NOT NULL) m
  JOIN loads l USING (load_ts)
), runs AS (
  SELECT *, load_no - row_number() OVER (PARTITION BY name_key ORDER BY load_no) AS run FROM members
)
SELECT name_key, min(load_ts) AS first_load, max(load_ts) AS last_load, count(*) AS loads
FROM runs GROUP BY name_key, run
