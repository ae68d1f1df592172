-- Presence names whose key matches no roster name.
WITH keyed AS (
  SELECT lower(trim(name)) AS name_key, name, craft, load_ts FROM presence WHERE name IS NOT NULL
), kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name_key
                        ORDER BY load_ts DESC, craft ASC NULLS LAST, name ASC) AS rn FROM keyed) WHERE rn = 1
)
SELECT k.name_key, k.name AS NAME, k.craft AS CRAFT, k.load_ts AS last_seen,
       (SELECT count(DISTINCT load_ts) FROM keyed x WHERE x.name_key = k.name_key) AS loads
FROM kept k
WHERE k.name_key NOT IN (SELECT lower(trim(name)) FROM people WHERE name IS NOT NULL)
