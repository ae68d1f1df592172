-- Name keys held by two or more person ids.
SELECT name_key, CAST(count(*) AS BIGINT) AS id_count, list_sort(list(id)) AS ids
FROM (SELECT DISTINCT lower(trim(name)) AS name_key, id FROM people WHERE name IS NOT NULL)
GROUP BY name_key HAVING count(*) >= 2
