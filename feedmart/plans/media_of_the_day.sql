-- One media item of the latest date (first by title, URL, newest load, then the other columns) with its display URL.
SELECT *, CASE WHEN MEDIA_TYPE = 'image' THEN IMAGE_URL WHEN MEDIA_TYPE = 'video' THEN URL END AS DISPLAY_URL
FROM ({latest_media}) m
ORDER BY TITLE ASC NULLS LAST, URL ASC NULLS LAST, LOAD_TS DESC, COPYRIGHT ASC NULLS LAST,
         APOD_DATE ASC NULLS LAST, EXPLANATION ASC NULLS LAST, HD_URL ASC NULLS LAST,
         MEDIA_TYPE ASC NULLS LAST, IMAGE_URL ASC NULLS LAST
LIMIT 1
