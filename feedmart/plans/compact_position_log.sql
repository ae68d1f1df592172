-- Distinct rows of the position log.
SELECT DISTINCT fix_id, track_id, latitude, longitude, api_timestamp, load_ts FROM position_fixes
