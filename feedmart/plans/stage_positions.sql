-- Staging view of the position log.
SELECT fix_id, track_id, load_ts AS RETRIEVED_AT, CAST(latitude AS DOUBLE) AS LATITUDE,
       CAST(longitude AS DOUBLE) AS LONGITUDE, CAST(api_timestamp AT TIME ZONE 'UTC' AS TIMESTAMP) AS API_TIMESTAMP
FROM position_fixes
