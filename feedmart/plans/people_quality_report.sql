-- Five roster checks with failing row counts.
SELECT 'repeated_id' AS check_name, count(*) - count(DISTINCT id) AS failing_rows FROM people
UNION ALL SELECT 'null_name', count(*) FILTER (WHERE name IS NULL) FROM people
UNION ALL SELECT 'agency_without_name',
       count(*) FILTER (WHERE NOT coalesce(json_valid(agency), false)
                         OR json_extract_string(agency, '$.name') IS NULL) FROM people
UNION ALL SELECT 'shared_name', count(*) FROM people
       WHERE name IS NOT NULL AND lower(trim(name)) IN (
         SELECT lower(trim(name)) FROM people WHERE name IS NOT NULL
         GROUP BY 1 HAVING count(DISTINCT id) >= 2)
UNION ALL SELECT 'death_before_birth', count(*) FILTER (WHERE date_of_death < date_of_birth) FROM people
