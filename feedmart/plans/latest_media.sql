-- Media rows on the greatest non-null date.
SELECT * FROM ({stage_media}) s WHERE APOD_DATE = (SELECT max(apod_date) FROM media)
