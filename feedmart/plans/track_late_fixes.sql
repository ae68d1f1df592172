-- Delivered fixes more than 600 s older than the newest fix their object had delivered before.
SELECT *, (epoch_us(state_ts) - epoch_us(load_ts)) / 1e6 AS delay_seconds
FROM (SELECT *, max(load_ts) OVER (PARTITION BY track_id ORDER BY delivered_at
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS state_ts
      FROM fix_deliveries) d
WHERE epoch_us(state_ts) - epoch_us(load_ts) > 600000000
