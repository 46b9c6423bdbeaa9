-- The clean click table: one row per id of the clicks with a wall-clock time.
SELECT * FROM ({{clean_clicks}})
