-- Pixel events with a parseable time: yyyyMMdd, weekday and Sunday-to-Saturday week of year (no shift).
WITH e AS (
  SELECT DISTINCT id, CASE WHEN regexp_full_match(log_date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?') THEN try_cast(log_date_time AS TIMESTAMP) END AS ts
  FROM pixel_events)
SELECT id, ts AS shifted_ts, strftime(ts, '%Y%m%d') AS ymd,
       ['SUN', 'MON', 'TUE', 'WED', 'THU', 'FRI', 'SAT'][dayofweek(ts) + 1] AS weekday,
       CAST((dayofyear(CAST(ts AS DATE) + CAST(6 - dayofweek(ts) AS INTEGER)) - 1) // 7 + 1 AS INTEGER) AS week_of_year
FROM e WHERE ts IS NOT NULL
