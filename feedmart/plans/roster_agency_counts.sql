-- Distinct people per agency and how many are up now.
SELECT AGENCY, count(DISTINCT ASTRONAUT_ID) AS people,
       count(DISTINCT CASE WHEN IS_IN_SPACE THEN ASTRONAUT_ID END) AS in_space
FROM ({roster}) r GROUP BY AGENCY
