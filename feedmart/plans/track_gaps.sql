-- Consecutive fixes of an object loaded more than 600 s apart (whole seconds).
SELECT track_id, p_ts AS gap_start, load_ts AS gap_end, gap AS gap_seconds
FROM (
  SELECT track_id, load_ts, lag(load_ts) OVER w AS p_ts,
         CAST(floor(epoch_us(load_ts) / 1000000) - floor(epoch_us(lag(load_ts) OVER w) / 1000000) AS BIGINT) AS gap
  FROM position_fixes
  WINDOW w AS (PARTITION BY track_id ORDER BY load_ts, fix_id)
)
WHERE p_ts IS NOT NULL AND gap > 600
