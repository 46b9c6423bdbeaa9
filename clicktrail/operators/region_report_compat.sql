-- Historical region report: a click counts once per matching band row; groups by own region and company.
WITH clicks AS (
  SELECT DISTINCT * FROM ad_clicks),
timed AS (
  SELECT *, CASE WHEN regexp_full_match(log_date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?')
                 THEN try_cast(log_date_time AS TIMESTAMP) END AS ts
  FROM clicks),
kept AS (
  SELECT * FROM timed
  WHERE ts IS NOT NULL AND region_sid IS NOT NULL AND NOT starts_with(region_sid, '99')),
bands AS (
  SELECT DISTINCT ip_band, company FROM dim_region_mobile_ip WHERE use_yn = 'Y' AND del_yn = 'N'),
joined AS (
  SELECT k.*, b.company FROM kept k LEFT JOIN bands b ON starts_with(k.http_remote_address, b.ip_band))
SELECT strftime(ts, '%Y-%m-%d') AS report_date, strftime(ts, '%H') AS report_hour, web_id,
       media_id, channel_id, products_id, campaign_id, link_id,
       CASE company WHEN 'SKT' THEN '5' WHEN 'KT' THEN '6' WHEN 'LGU+' THEN '7' ELSE region_sid END AS region_sid,
       count(p_cid) AS total_count, count(DISTINCT p_cid) AS audience_size
FROM joined
GROUP BY strftime(ts, '%Y-%m-%d'), strftime(ts, '%H'), web_id, media_id, channel_id, products_id,
         campaign_id, link_id, joined.region_sid, company
