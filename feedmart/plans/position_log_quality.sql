-- Daily quality counts of the position log.
SELECT CAST(load_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS row_count,
       count(*) - count(DISTINCT fix_id) AS repeated_rows,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS null_coordinate_rows,
       count(*) FILTER (WHERE api_timestamp IS NULL) AS null_source_time_rows,
       count(*) FILTER (WHERE epoch_us(load_ts) - epoch_us(api_timestamp) > 300000000) AS late_rows
FROM position_fixes GROUP BY 1
