-- Whom the roster mart showed as up after each presence fetch, from the snapshots live at that time.
WITH listed AS ({decode_presence}), records AS ({decode_people_pages}), fetches AS (
  SELECT feed, fetch_id, max(fetched_at) AS ts FROM payloads WHERE feed IN ('presence', 'people') GROUP BY feed, fetch_id
), live AS (
  SELECT r.fetch_id, r.ts AS rebuilt_at,
         arg_max(s.fetch_id, (s.ts, s.fetch_id)) FILTER (s.feed = 'presence' AND s.fetch_id IN (SELECT fetch_id FROM listed)) AS presence_fetch_id,
         arg_max(s.fetch_id, (s.ts, s.fetch_id)) FILTER (s.feed = 'people' AND s.fetch_id IN (SELECT fetch_id FROM records)) AS people_fetch_id
  FROM fetches r JOIN fetches s ON (s.ts, s.fetch_id) <= (r.ts, r.fetch_id)
  WHERE r.feed = 'presence' GROUP BY r.fetch_id, r.ts
)
SELECT live.fetch_id, rebuilt_at, presence_fetch_id, people_fetch_id, p.ID AS ASTRONAUT_ID, p.NAME, min(l.CRAFT) AS CURRENT_CRAFT
FROM live
JOIN listed l ON l.fetch_id = presence_fetch_id
JOIN records p ON p.fetch_id = people_fetch_id AND lower(trim(p.NAME)) = lower(trim(l.NAME))
WHERE CASE WHEN json_valid(p.AGENCY) THEN json_extract_string(p.AGENCY, '$.name') END IS NOT NULL
GROUP BY ALL
