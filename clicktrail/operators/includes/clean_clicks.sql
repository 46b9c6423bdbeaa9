-- Clicks with a wall-clock time, one row per id, with event_ts, log_date and log_hour.
WITH c AS (SELECT DISTINCT * FROM ad_clicks),
t AS (SELECT *, CASE WHEN regexp_full_match(log_date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?') THEN try_cast(log_date_time AS TIMESTAMP) END AS event_ts FROM c)
SELECT *, strftime(event_ts, '%Y-%m-%d') AS log_date, strftime(event_ts, '%H') AS log_hour
FROM t WHERE event_ts IS NOT NULL
