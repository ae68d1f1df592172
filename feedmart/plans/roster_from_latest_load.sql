-- Roster mart with presence taken only from the newest presence load.
SELECT ID AS ASTRONAUT_ID, NAME, STATUS, AGENCY, NATIONALITY, IS_IN_SPACE, CURRENT_CRAFT, AGE, BIO,
       PROFILE_IMAGE, WIKI AS WIKIPEDIA_URL, LOAD_TS
FROM (
WITH kept AS (
  SELECT name_key, craft FROM (
    SELECT lower(trim(name)) AS name_key, craft,
           row_number() OVER (PARTITION BY lower(trim(name))
                              ORDER BY load_ts DESC, craft ASC NULLS LAST, name ASC) AS rn
    FROM presence WHERE name IS NOT NULL AND load_ts = (SELECT max(load_ts) FROM presence))
  WHERE rn = 1
)
SELECT p.id AS ID, p.url AS URL, p.name AS NAME,
       CASE WHEN json_valid(p.status) THEN json_extract_string(p.status, '$.name') END AS STATUS,
       CASE WHEN json_valid(p.type) THEN json_extract_string(p.type, '$.name') END AS TYPE,
       k.name_key IS NOT NULL AS IS_IN_SPACE,
       p.time_in_space AS TIME_IN_SPACE, p.eva_time AS EVA_TIME, p.age AS AGE,
       p.date_of_birth AS DATE_OF_BIRTH, p.date_of_death AS DATE_OF_DEATH, p.nationality AS NATIONALITY,
       p.bio AS BIO, p.twitter AS TWITTER, p.instagram AS INSTAGRAM, p.wiki AS WIKI,
       CASE WHEN json_valid(p.agency) THEN json_extract_string(p.agency, '$.name') END AS AGENCY,
       p.profile_image AS PROFILE_IMAGE, p.profile_image_thumbnail AS PROFILE_IMAGE_THUMBNAIL,
       p.flights_count AS FLIGHTS_COUNT, p.landings_count AS LANDINGS_COUNT,
       p.spacewalks_count AS SPACEWALKS_COUNT, p.last_flight AS LAST_FLIGHT, p.first_flight AS FIRST_FLIGHT,
       k.craft AS CURRENT_CRAFT, p.load_ts AS LOAD_TS
FROM people p LEFT JOIN kept k ON lower(trim(p.name)) = k.name_key
) s
WHERE AGENCY IS NOT NULL AND NAME IS NOT NULL
