-- Daily click-to-landing pair counts per pixel and link key.
WITH touches AS ({{classify_touches}}),
t AS (SELECT * REPLACE (CASE WHEN channel_id IS NULL OR trim(channel_id) = '' THEN '' ELSE channel_id END AS channel_id)
      FROM touches WHERE process_date IS NOT NULL),
pairs AS (
  SELECT c.process_date, c.pixel_id, c.media_id, c.channel_id, c.products_id, c.campaign_id, c.link_id, c.p_cid
  FROM t c JOIN t l
    ON c.conversion_rawdata_type_code = 'CRT006' AND l.conversion_rawdata_type_code = 'CRT001'
   AND c.process_date = l.process_date AND c.pixel_id = l.pixel_id AND c.media_id = l.media_id
   AND c.channel_id = l.channel_id AND c.products_id = l.products_id AND c.campaign_id = l.campaign_id
   AND c.link_id = l.link_id AND c.utm_content = l.utm_content)
SELECT process_date AS report_date, pixel_id, media_id, channel_id, products_id, campaign_id, link_id,
       count(p_cid) AS click_and_pageview, count(DISTINCT p_cid) AS unique_click_and_pageview
FROM pairs GROUP BY ALL
