-- Pages landed and read, records and completion of each paged people fetch.
SELECT fetch_id, max(fetched_at) AS fetched_at, max(pages_landed) AS pages_landed,
       count(*) FILTER (WHERE is_read) AS pages_read,
       coalesce(sum(n_records) FILTER (WHERE is_read), 0) AS records, bool_or(complete) AS complete
FROM ({_people_page_flags}) f
GROUP BY fetch_id
