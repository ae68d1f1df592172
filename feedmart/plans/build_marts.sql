-- Rows each model yields when all staging views and marts are rebuilt.
SELECT 'stage_positions' AS model, 'view' AS kind, (SELECT count(*) FROM ({stage_positions})) AS row_count
UNION ALL SELECT 'stage_media', 'view', (SELECT count(*) FROM ({stage_media}))
UNION ALL SELECT 'stage_roster', 'view', (SELECT count(*) FROM ({stage_roster}))
UNION ALL SELECT 'track_metrics', 'table', (SELECT count(*) FROM ({track_metrics}))
UNION ALL SELECT 'latest_media', 'table', (SELECT count(*) FROM ({latest_media}))
UNION ALL SELECT 'roster', 'table', (SELECT count(*) FROM ({roster}))
