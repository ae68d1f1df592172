-- Keys of usable responses (body level) and people records (record level) outside the declared schemas.
WITH usable AS (
  SELECT DISTINCT ON (fetch_id, page_no) feed, fetch_id, page_no, body FROM payloads
  WHERE status < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), declared_body(feed, k) AS (
  VALUES ('positions', 'message'), ('positions', 'timestamp'), ('positions', 'iss_position'),
         ('media', 'copyright'), ('media', 'date'), ('media', 'explanation'), ('media', 'hdurl'),
         ('media', 'media_type'), ('media', 'service_version'), ('media', 'title'), ('media', 'url'),
         ('presence', 'message'), ('presence', 'number'), ('presence', 'people'),
         ('people', 'count'), ('people', 'next'), ('people', 'previous'), ('people', 'results')
), declared_record(k) AS (
  VALUES ('id'), ('url'), ('name'), ('status'), ('type'), ('in_space'), ('time_in_space'), ('eva_time'),
         ('age'), ('date_of_birth'), ('date_of_death'), ('nationality'), ('bio'), ('twitter'), ('instagram'),
         ('wiki'), ('agency'), ('profile_image'), ('profile_image_thumbnail'), ('flights_count'),
         ('landings_count'), ('spacewalks_count'), ('last_flight'), ('first_flight')
), body_keys AS (
  SELECT DISTINCT feed, fetch_id, page_no, unnest(json_keys(body)) AS k FROM usable
), recs AS (
  SELECT feed, fetch_id, page_no, unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS r
  FROM usable WHERE feed = 'people' AND json_type(body, '$.results') = 'ARRAY'
), record_keys AS (
  SELECT DISTINCT feed, fetch_id, page_no, unnest(json_keys(r)) AS k FROM recs WHERE json_type(r) = 'OBJECT'
)
SELECT feed, 'body' AS level, k AS json_key, count(*) AS responses
FROM body_keys b WHERE NOT EXISTS (SELECT 1 FROM declared_body d WHERE d.feed = b.feed AND d.k = b.k)
GROUP BY feed, k
UNION ALL
SELECT feed, 'record', k, count(*)
FROM record_keys WHERE k NOT IN (SELECT k FROM declared_record)
GROUP BY feed, k
