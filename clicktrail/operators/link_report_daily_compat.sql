-- Daily link report with the historical join that ignores media.
WITH touches AS ({{classify_touches}}),
t AS (SELECT * REPLACE (CASE WHEN channel_id IS NULL OR trim(channel_id) = '' THEN '' ELSE channel_id END AS channel_id),
             CASE WHEN regexp_full_match(log_date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?')
                  THEN strftime(try_cast(log_date_time AS TIMESTAMP), '%H') END AS hh
      FROM touches WHERE process_date IS NOT NULL),
inflow AS (
  SELECT process_date, pixel_id, media_id, channel_id, products_id, campaign_id, link_id,
         count(p_cid) AS click, count(DISTINCT p_cid) AS unique_click
  FROM t WHERE conversion_rawdata_type_code <> 'CRT001' GROUP BY ALL),
pairs AS (
  SELECT c.process_date, c.pixel_id, c.media_id, c.channel_id, c.products_id, c.campaign_id, c.link_id, c.p_cid
  FROM t c JOIN t l
    ON c.conversion_rawdata_type_code = 'CRT006' AND l.conversion_rawdata_type_code = 'CRT001'
   AND c.process_date = l.process_date AND c.pixel_id = l.pixel_id AND c.media_id = l.media_id
   AND c.channel_id = l.channel_id AND c.products_id = l.products_id AND c.campaign_id = l.campaign_id
   AND c.link_id = l.link_id AND c.utm_content = l.utm_content),
landed AS (
  SELECT process_date, pixel_id, media_id, channel_id, products_id, campaign_id, link_id,
         count(p_cid) AS click_and_pageview, count(DISTINCT p_cid) AS unique_click_and_pageview
  FROM pairs GROUP BY ALL),
sites AS (SELECT web_id, pixel_id FROM dim_web WHERE use_yn = 'Y' AND del_yn = 'N' AND trim(pixel_id) <> '')
SELECT i.process_date AS report_date, s.web_id, i.media_id, i.channel_id, i.products_id, i.campaign_id, i.link_id,
       CAST(0 AS INTEGER) AS impression, CAST(0 AS INTEGER) AS reach, i.click, i.unique_click,
       coalesce(d.click_and_pageview, 0) AS click_and_pageview,
       coalesce(d.unique_click_and_pageview, 0) AS unique_click_and_pageview
FROM inflow i
LEFT JOIN landed d
  ON d.process_date = i.process_date AND d.pixel_id = i.pixel_id AND d.channel_id = i.channel_id
 AND d.products_id = i.products_id AND d.campaign_id = i.campaign_id AND d.link_id = i.link_id
JOIN sites s ON s.pixel_id = i.pixel_id
