-- Arrivals in the five minutes before the minute after the latest touch, per pixel and channel.
WITH touches AS ({{classify_touches}}),
t AS (SELECT *, CASE WHEN regexp_full_match(log_date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?') THEN try_cast(log_date_time AS TIMESTAMP) END AS ts FROM touches),
w AS (SELECT date_trunc('minute', max(ts)) + INTERVAL 1 MINUTE AS window_end FROM t)
SELECT w.window_end - INTERVAL 5 MINUTE AS window_start, w.window_end, pixel_id,
       CASE WHEN channel_id IS NULL OR trim(channel_id) = '' THEN '' ELSE channel_id END AS channel_id,
       count(p_cid) AS click, count(DISTINCT p_cid) AS unique_click
FROM t, w
WHERE conversion_rawdata_type_code <> 'CRT001' AND ts >= w.window_end - INTERVAL 5 MINUTE AND ts < w.window_end
GROUP BY ALL
