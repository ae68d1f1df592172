-- Single-object track: the whole log read as one sequence.
WITH ordered AS (
  SELECT fix_id, latitude, longitude, load_ts,
         lag(latitude)  OVER w AS p_lat,
         lag(longitude) OVER w AS p_lon,
         lag(load_ts)   OVER w AS p_ts,
         row_number()   OVER w AS rn
  FROM position_fixes
  WINDOW w AS (ORDER BY load_ts, fix_id)
), legs AS (
  SELECT *,
         2 * 6371.01 * asin(sqrt(CASE WHEN hav > 1 THEN 1.0 ELSE hav END)) AS km,
         (floor(epoch_us(load_ts) / 1000000) - floor(epoch_us(p_ts) / 1000000)) / 3600.0 AS h
  FROM (SELECT *, pow(sin(radians(latitude - p_lat) / 2), 2)
                  + cos(radians(p_lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - p_lon) / 2), 2) AS hav
        FROM ordered)
  WHERE rn > 1 AND p_lat IS NOT NULL AND p_lon IS NOT NULL
)
SELECT fix_id, latitude AS LATITUDE, longitude AS LONGITUDE, load_ts AS RETRIEVED_AT,
       km AS DISTANCE_TRAVELED_KM,
       CASE WHEN h > 0 AND km / h > 0 THEN km / h ELSE 27600.0 END AS SPEED_KPH
FROM legs
