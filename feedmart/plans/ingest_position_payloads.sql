-- Rows appended to the position log: every decoded fix, stamped with its fetch time.
SELECT LATITUDE, LONGITUDE, API_TIMESTAMP, fetched_at AS LOAD_TS FROM ({decode_positions}) d
