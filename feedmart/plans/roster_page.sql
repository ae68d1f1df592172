-- Default roster view: everyone up now.
SELECT * FROM ({roster}) r WHERE IS_IN_SPACE
