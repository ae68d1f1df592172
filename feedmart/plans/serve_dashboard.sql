-- The media card, everyone up now, and each object's current position.
SELECT 'media' AS panel, CAST(NULL AS BIGINT) AS item_id, APOD_DATE AS as_of, TITLE AS media_title,
       CAST(NULL AS VARCHAR) AS person_name, CAST(NULL AS VARCHAR) AS speed_label
FROM ({media_of_the_day}) m
UNION ALL
SELECT 'roster', ASTRONAUT_ID, LOAD_TS, NULL, NAME, NULL FROM ({roster}) r WHERE IS_IN_SPACE
UNION ALL
SELECT 'position', track_id, RETRIEVED_AT, NULL, NULL, SPEED_LABEL FROM ({current_position}) p
