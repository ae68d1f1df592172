-- Head count and listed rows per load and craft.
SELECT load_ts, craft, count(DISTINCT lower(trim(name))) AS crew, count(*) AS listed
FROM presence GROUP BY load_ts, craft
