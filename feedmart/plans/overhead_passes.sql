-- Unbroken runs of fixes within 1000 km of a place, at most 600 s apart.
WITH counting AS (
  SELECT track_id, api_timestamp, latitude, longitude,
         row_number() OVER (PARTITION BY track_id, api_timestamp ORDER BY load_ts DESC, fix_id DESC) AS newest
  FROM position_fixes
  WHERE api_timestamp IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), measured AS (
  SELECT place, track_id, api_timestamp AS ts,
         2 * 6371.01 * asin(sqrt(least(1.0, pow(sin(radians(latitude - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon) / 2), 2)))) AS km
  FROM counting, (VALUES ('a', 0.0, 0.0), ('b', 45.0, 10.0), ('c', -35.0, 150.0)) AS places(place, lat, lon)
  WHERE newest = 1
), marked AS (
  SELECT *, CASE WHEN lag(km) OVER w <= 1000 AND epoch_us(ts) - epoch_us(lag(ts) OVER w) <= 600000000 THEN 0 ELSE 1 END AS starts
  FROM measured WINDOW w AS (PARTITION BY place, track_id ORDER BY ts)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY place, track_id ORDER BY ts) AS pass FROM marked WHERE km <= 1000
)
SELECT place, track_id, min(ts) AS pass_start, max(ts) AS pass_end, count(*) AS fixes, min(km) AS closest_km, arg_min(ts, (km, ts)) AS closest_at
FROM numbered GROUP BY place, track_id, pass
