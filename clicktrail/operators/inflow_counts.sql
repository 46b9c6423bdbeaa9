-- Daily arrivals (every type but landings) and distinct visitors per pixel and link key.
WITH touches AS ({{classify_touches}}),
t AS (SELECT *, CASE WHEN channel_id IS NULL OR trim(channel_id) = '' THEN '' ELSE channel_id END AS ch
      FROM touches WHERE process_date IS NOT NULL AND conversion_rawdata_type_code <> 'CRT001')
SELECT process_date AS report_date, pixel_id, media_id, ch AS channel_id, products_id, campaign_id, link_id,
       count(p_cid) AS click, count(DISTINCT p_cid) AS unique_click
FROM t GROUP BY ALL
