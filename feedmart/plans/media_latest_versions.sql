-- Latest load of each media item (date, URL); ties on load time go by the other columns in order.
SELECT apod_date, url, copyright, explanation, hd_url, media_type, service_version, title, load_ts
FROM (SELECT *, row_number() OVER (PARTITION BY apod_date, url
                                   ORDER BY load_ts DESC, title ASC NULLS LAST, explanation ASC NULLS LAST,
                                            copyright ASC NULLS LAST, hd_url ASC NULLS LAST,
                                            media_type ASC NULLS LAST, service_version ASC NULLS LAST) AS rn
      FROM media WHERE apod_date IS NOT NULL AND url IS NOT NULL)
WHERE rn = 1
