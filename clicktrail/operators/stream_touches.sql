-- Touches stored by the stream after a restart: exactly the batch classification.
SELECT * FROM ({{classify_touches}})
