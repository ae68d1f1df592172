-- Distinct pages of people fetches with how the fetch reads them.
WITH pages AS (
  SELECT DISTINCT ON (fetch_id, page_no) fetch_id, page_no, status, body, fetched_at
  FROM payloads WHERE feed = 'people'
), flags AS (
  SELECT *, coalesce(status < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END,
                     false) AS ok
  FROM pages
), flags2 AS (
  SELECT *, ok AND coalesce(json_type(body, '$.results') = 'NULL', false) AS results_null,
            ok AND coalesce(json_extract_string(body, '$.next'), '') = '' AS is_last,
            CASE WHEN ok AND json_type(body, '$.results') = 'ARRAY'
                 THEN json_array_length(body, '$.results') ELSE 0 END AS n_records
  FROM flags
), missing AS (
  SELECT c.fetch_id, min(c.m) AS first_missing
  FROM (SELECT fetch_id, page_no + 1 AS m FROM flags2 UNION ALL SELECT DISTINCT fetch_id, 1 FROM flags2) c
  WHERE NOT EXISTS (SELECT 1 FROM flags2 f WHERE f.fetch_id = c.fetch_id AND f.page_no = c.m)
  GROUP BY c.fetch_id
), per_fetch AS (
  SELECT fetch_id, count(*) AS pages_landed,
         min(page_no) FILTER (WHERE NOT ok OR results_null) AS first_bad,
         min(page_no) FILTER (WHERE ok AND NOT results_null AND is_last) AS first_last
  FROM flags2 GROUP BY fetch_id
), stops AS (
  SELECT p.fetch_id, p.pages_landed, m.first_missing, p.first_bad, p.first_last,
         least(coalesce(p.first_bad, m.first_missing), m.first_missing,
               coalesce(p.first_last + 1, m.first_missing)) AS stop_page
  FROM per_fetch p JOIN missing m USING (fetch_id)
)
SELECT f.*, s.pages_landed, s.stop_page,
       f.page_no >= 1 AND f.page_no < s.stop_page AS is_read,
       coalesce(s.first_last IS NOT NULL AND s.first_last < coalesce(s.first_bad, s.first_missing)
                AND s.first_last < s.first_missing, false) AS complete
FROM flags2 f JOIN stops s USING (fetch_id)
