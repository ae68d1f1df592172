-- Display fields of each roster card.
SELECT ASTRONAUT_ID, NAME, AGENCY, NATIONALITY, STATUS,
       CASE WHEN PROFILE_IMAGE IS NULL OR PROFILE_IMAGE = '' OR suffix(PROFILE_IMAGE, 'nasa-logo.svg')
            THEN 'https://upload.wikimedia.org/wikipedia/commons/e/e5/NASA_logo.svg' ELSE PROFILE_IMAGE END AS IMAGE_URL,
       CASE WHEN IS_IN_SPACE AND CURRENT_CRAFT <> '' THEN CURRENT_CRAFT END AS CRAFT_LABEL,
       CASE WHEN WIKIPEDIA_URL <> '' THEN WIKIPEDIA_URL END AS WIKI_LINK,
       CASE WHEN BIO <> '' THEN BIO END AS BIO_TEXT
FROM ({roster}) r
