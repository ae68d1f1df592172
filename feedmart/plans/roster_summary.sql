-- Roster header figures.
SELECT count(*) AS roster_rows, count(*) FILTER (WHERE IS_IN_SPACE) AS in_space_rows,
       CAST((count(*) + 11) // 12 AS BIGINT) AS pages
FROM ({roster}) r
