-- Legs, distance and speed statistics per object and UTC day.
SELECT track_id, CAST(RETRIEVED_AT AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS legs,
       coalesce(sum(DISTANCE_TRAVELED_KM), 0.0) AS distance_km,
       max(SPEED_KPH) AS max_speed_kph, avg(SPEED_KPH) AS mean_speed_kph
FROM ({track_metrics}) m
GROUP BY 1, 2
