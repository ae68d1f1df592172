-- Scheduled runs of each feed listed minute by minute, and the runs of those without a usable response.
WITH landed AS (
  SELECT feed, fetch_id, page_no, max(fetched_at) AS fetched_at, bool_or(ok) AS ok
  FROM ({classify_payloads}) c GROUP BY feed, fetch_id, page_no
), due AS (
  SELECT feed, t AS due_at, lead(t) OVER (PARTITION BY feed ORDER BY t) AS next_at
  FROM (SELECT feed, schedule, unnest(generate_series(
               (SELECT date_trunc('day', min(fetched_at) AT TIME ZONE 'UTC') - INTERVAL 8 DAY FROM landed),
               (SELECT max(fetched_at) AT TIME ZONE 'UTC' + INTERVAL 8 DAY FROM landed), INTERVAL 1 MINUTE)) AS t
        FROM feed_specs) m
  WHERE CASE WHEN schedule = '@daily' THEN hour(t) = 0 AND minute(t) = 0
             WHEN schedule = '@weekly' THEN dayofweek(t) = 0 AND hour(t) = 0 AND minute(t) = 0
             WHEN regexp_matches(schedule, '^\*/[0-9]+ \* \* \* \*$')
               THEN minute(t) % CAST(regexp_extract(schedule, '[0-9]+') AS BIGINT) = 0
             ELSE false END
), slots AS (
  SELECT d.feed, d.due_at, d.next_at, coalesce(bool_or(l.ok), false) AS served, count(l.fetch_id) AS responses
  FROM due d
  LEFT JOIN (SELECT l.feed, l.fetch_id, l.ok, d.due_at
             FROM landed l ASOF JOIN due d ON l.feed = d.feed AND l.fetched_at AT TIME ZONE 'UTC' >= d.due_at) l
    ON l.feed = d.feed AND l.due_at = d.due_at
  GROUP BY ALL
), spanned AS (
  SELECT s.*, row_number() OVER (PARTITION BY s.feed ORDER BY due_at)
              - row_number() OVER (PARTITION BY s.feed, served ORDER BY due_at) AS island
  FROM slots s
  JOIN (SELECT feed, min(due_at) AS a, max(due_at) AS b FROM slots WHERE responses > 0 GROUP BY feed) e
    ON e.feed = s.feed AND due_at BETWEEN a AND b
)
SELECT feed, min(due_at) AT TIME ZONE 'UTC' AS outage_start, max(next_at) AT TIME ZONE 'UTC' AS outage_end,
       count(*) AS missed_runs, CAST(sum(responses) AS BIGINT) AS failed_responses
FROM spanned WHERE NOT served GROUP BY feed, island
