-- Newest leg of each object with display labels; legs sharing a repeated fix are ordered by their previous fix.
WITH m AS (
WITH ordered AS (
  SELECT track_id, fix_id, latitude, longitude, load_ts,
         lag(latitude)  OVER w AS p_lat,
         lag(longitude) OVER w AS p_lon,
         lag(load_ts)   OVER w AS p_ts,
         lag(fix_id)    OVER w AS p_fix,
         row_number()   OVER w AS rn
  FROM position_fixes
  WINDOW w AS (PARTITION BY track_id ORDER BY load_ts, fix_id)
), legs AS (
  SELECT *,
         2 * 6371.01 * asin(sqrt(CASE WHEN hav > 1 THEN 1.0 ELSE hav END)) AS km,
         (floor(epoch_us(load_ts) / 1000000) - floor(epoch_us(p_ts) / 1000000)) / 3600.0 AS h
  FROM (SELECT *, pow(sin(radians(latitude - p_lat) / 2), 2)
                  + cos(radians(p_lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - p_lon) / 2), 2) AS hav
        FROM ordered)
  WHERE rn > 1 AND p_lat IS NOT NULL AND p_lon IS NOT NULL
)
SELECT track_id, fix_id, latitude AS LATITUDE, longitude AS LONGITUDE, load_ts AS RETRIEVED_AT,
       km AS DISTANCE_TRAVELED_KM,
       CASE WHEN h > 0 AND km / h > 0 THEN km / h ELSE 27600.0 END AS SPEED_KPH, p_ts, p_fix
FROM legs
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY track_id
                               ORDER BY RETRIEVED_AT DESC, fix_id DESC, p_ts DESC, p_fix DESC) AS rn
  FROM m WHERE RETRIEVED_AT IS NOT NULL
)
SELECT track_id, fix_id, LATITUDE, LONGITUDE, RETRIEVED_AT, DISTANCE_TRAVELED_KM, SPEED_KPH,
       strftime(RETRIEVED_AT AT TIME ZONE 'UTC', '%H:%M:%S') || ' UTC' AS TIME_LABEL,
       format('{:,d}', CAST(round_even(SPEED_KPH, 0) AS BIGINT)) || ' km/h' AS SPEED_LABEL
FROM ranked WHERE rn = 1
