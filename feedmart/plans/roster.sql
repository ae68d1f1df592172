-- Roster mart: named people with a named agency.
SELECT ID AS ASTRONAUT_ID, NAME, STATUS, AGENCY, NATIONALITY, IS_IN_SPACE, CURRENT_CRAFT, AGE, BIO,
       PROFILE_IMAGE, WIKI AS WIKIPEDIA_URL, LOAD_TS
FROM ({stage_roster}) s
WHERE AGENCY IS NOT NULL AND NAME IS NOT NULL
