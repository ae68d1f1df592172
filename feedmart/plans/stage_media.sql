-- Staging view of media.
SELECT copyright AS COPYRIGHT, apod_date AS APOD_DATE, explanation AS EXPLANATION, hd_url AS HD_URL,
       media_type AS MEDIA_TYPE, title AS TITLE, url AS URL, url AS IMAGE_URL, load_ts AS LOAD_TS
FROM media
