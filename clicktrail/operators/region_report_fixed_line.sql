-- Hourly region report over clicks from no carrier band, by the click's own region.
WITH clicks AS (
  SELECT DISTINCT * FROM ad_clicks),
timed AS (
  SELECT *, CASE WHEN regexp_full_match(log_date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?')
                 THEN try_cast(log_date_time AS TIMESTAMP) END AS ts
  FROM clicks),
kept AS (
  SELECT * FROM timed t
  WHERE ts IS NOT NULL AND region_sid IS NOT NULL AND NOT starts_with(region_sid, '99')
    AND NOT EXISTS (SELECT 1 FROM dim_region_mobile_ip b
                    WHERE b.use_yn = 'Y' AND b.del_yn = 'N'
                      AND starts_with(t.http_remote_address, b.ip_band)))
SELECT strftime(ts, '%Y-%m-%d') AS report_date, strftime(ts, '%H') AS report_hour, web_id,
       media_id, channel_id, products_id, campaign_id, link_id, region_sid,
       count(p_cid) AS total_count, count(DISTINCT p_cid) AS audience_size
FROM kept
GROUP BY ALL
