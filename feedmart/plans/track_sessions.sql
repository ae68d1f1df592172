-- Observation sessions split at gaps over 1800 s (exact microseconds).
WITH marked AS (
  SELECT track_id, load_ts,
         CASE WHEN lag(load_ts) OVER w IS NULL
                OR epoch_us(load_ts) - epoch_us(lag(load_ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS is_start
  FROM position_fixes
  WINDOW w AS (PARTITION BY track_id ORDER BY load_ts, fix_id)
), numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY track_id ORDER BY load_ts, is_start DESC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM marked
)
SELECT track_id, min(load_ts) AS session_start, max(load_ts) AS session_end, count(*) AS fixes
FROM numbered GROUP BY track_id, session_no
