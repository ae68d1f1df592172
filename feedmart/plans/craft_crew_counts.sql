-- Head count per craft in the newest presence load.
SELECT craft, count(DISTINCT lower(trim(name))) AS crew, load_ts
FROM presence WHERE load_ts = (SELECT max(load_ts) FROM presence)
GROUP BY craft, load_ts
