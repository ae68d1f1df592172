-- Newest raw fix of every object.
SELECT track_id, fix_id, latitude, longitude, api_timestamp, load_ts
FROM (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY load_ts DESC, fix_id DESC) AS rn
      FROM position_fixes)
WHERE rn = 1
