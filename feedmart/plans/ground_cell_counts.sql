-- Fixes and distinct objects per UTC day and one-degree cell.
SELECT CAST(load_ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(floor(latitude) AS INTEGER) AS cell_lat,
       CAST(floor(longitude) AS INTEGER) AS cell_lon, count(*) AS fixes, count(DISTINCT track_id) AS tracks
FROM position_fixes WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2, 3
