-- The clean click table written by the stream after a restart.
SELECT * FROM ({{clean_clicks}})
