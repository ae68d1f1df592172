-- The track mart over all delivered fixes, late or not.
WITH position_fixes AS (SELECT * FROM fix_deliveries)
SELECT * FROM ({track_metrics}) m
