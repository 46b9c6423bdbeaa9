-- Hourly link report rows whose counts change with the rows received more than ten minutes after their hour.
WITH touches AS ({{classify_touches}}),
dated AS (
  SELECT * REPLACE (CASE WHEN channel_id IS NULL OR trim(channel_id) = '' THEN '' ELSE channel_id END AS channel_id),
         CASE WHEN regexp_full_match(log_date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?') THEN try_cast(log_date_time AS TIMESTAMP) END AS ts
  FROM touches WHERE process_date IS NOT NULL),
t AS (
  SELECT *, strftime(ts, '%H') AS hh, unnest(CASE WHEN epoch_us(iso_date) < epoch_us(date_trunc('hour', ts) - INTERVAL 470 MINUTE)
                                                  THEN ['final', 'published'] ELSE ['final'] END) AS version
  FROM dated),
inflow AS (
  SELECT version, process_date, hh, pixel_id, media_id, channel_id, products_id, campaign_id, link_id, count(p_cid) AS click, count(DISTINCT p_cid) AS unique_click
  FROM t WHERE conversion_rawdata_type_code <> 'CRT001' GROUP BY ALL),
landings AS (
  SELECT version, process_date, hh, pixel_id, media_id, channel_id, products_id, campaign_id, link_id, utm_content, count(*) AS landings
  FROM t WHERE conversion_rawdata_type_code = 'CRT001' GROUP BY ALL),
landed AS (
  SELECT version, process_date, hh, pixel_id, media_id, channel_id, products_id, campaign_id, link_id, sum(landings) FILTER (p_cid IS NOT NULL) AS pairs, count(DISTINCT p_cid) AS visitors
  FROM t JOIN landings USING (version, process_date, hh, pixel_id, media_id, channel_id, products_id, campaign_id, link_id, utm_content)
  WHERE conversion_rawdata_type_code = 'CRT006' GROUP BY ALL),
report AS (
  SELECT version, process_date, hh, pixel_id, media_id, channel_id, products_id, campaign_id, link_id, click, unique_click, coalesce(pairs, 0) AS pairs, coalesce(visitors, 0) AS visitors
  FROM inflow LEFT JOIN landed USING (version, process_date, hh, pixel_id, media_id, channel_id, products_id, campaign_id, link_id)),
counts AS (
  SELECT process_date, hh, pixel_id, media_id, channel_id, products_id, campaign_id, link_id, CAST(coalesce(sum(click) FILTER (version = 'published'), 0) AS BIGINT) AS published_click, CAST(coalesce(sum(click) FILTER (version = 'final'), 0) AS BIGINT) AS final_click, CAST(coalesce(sum(unique_click) FILTER (version = 'published'), 0) AS BIGINT) AS published_unique_click, CAST(coalesce(sum(unique_click) FILTER (version = 'final'), 0) AS BIGINT) AS final_unique_click, CAST(coalesce(sum(pairs) FILTER (version = 'published'), 0) AS BIGINT) AS published_pairs, CAST(coalesce(sum(pairs) FILTER (version = 'final'), 0) AS BIGINT) AS final_pairs, CAST(coalesce(sum(visitors) FILTER (version = 'published'), 0) AS BIGINT) AS published_visitors, CAST(coalesce(sum(visitors) FILTER (version = 'final'), 0) AS BIGINT) AS final_visitors
  FROM report GROUP BY ALL)
SELECT process_date AS report_date, hh AS report_hour, web_id, media_id, channel_id, products_id, campaign_id, link_id,
       published_click, final_click AS click, published_unique_click, final_unique_click AS unique_click,
       published_pairs AS published_click_and_pageview, final_pairs AS click_and_pageview,
       published_visitors AS published_unique_click_and_pageview, final_visitors AS unique_click_and_pageview
FROM counts JOIN dim_web USING (pixel_id)
WHERE use_yn = 'Y' AND del_yn = 'N' AND trim(pixel_id) <> ''
  AND (published_click, published_unique_click, published_pairs, published_visitors) <> (final_click, final_unique_click, final_pairs, final_visitors)
