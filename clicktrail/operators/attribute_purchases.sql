-- Each purchase credited to the visitor's latest non-direct touch within 28 days before it, else direct.
WITH touches AS ({{classify_touches}}),
p AS (
  SELECT DISTINCT id, purchased.pixel_id AS pixel_id, purchased.p_cid AS p_cid, purchased.value AS value,
         purchased.currency AS currency, log_date_time
  FROM pixel_events WHERE purchased IS NOT NULL),
pt AS (
  SELECT *, CASE WHEN regexp_full_match(log_date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?')
                 THEN try_cast(log_date_time AS TIMESTAMP) END AS ts FROM p),
purchases AS (SELECT * FROM pt WHERE pixel_id IS NOT NULL AND p_cid IS NOT NULL AND ts IS NOT NULL),
tt AS (
  SELECT *, CASE WHEN regexp_full_match(log_date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?')
                 THEN try_cast(log_date_time AS TIMESTAMP) END AS ts
  FROM touches WHERE conversion_rawdata_type_code <> 'CRT002'),
ranked AS (
  SELECT p.id AS purchase_id, t.ids, t.conversion_rawdata_type_code, t.media_id, t.channel_id, t.products_id,
         t.campaign_id, t.link_id,
         row_number() OVER (PARTITION BY p.id ORDER BY t.ts DESC, t.conversion_rawdata_type_code DESC, t.ids DESC) AS rn
  FROM purchases p JOIN tt t ON t.pixel_id = p.pixel_id AND t.p_cid = p.p_cid
   AND t.ts <= p.ts AND t.ts >= p.ts - INTERVAL 672 HOUR)
SELECT p.id AS purchase_id, strftime(p.ts, '%Y-%m-%d') AS purchase_date, p.pixel_id, p.p_cid, r.ids AS touch_ids,
       coalesce(r.conversion_rawdata_type_code, 'CRT002') AS conversion_rawdata_type_code,
       coalesce(r.media_id, '') AS media_id, coalesce(r.channel_id, 'chn_direct') AS channel_id,
       coalesce(r.products_id, '') AS products_id, coalesce(r.campaign_id, '') AS campaign_id,
       coalesce(r.link_id, '') AS link_id,
       coalesce(try_cast(round(try_cast(trim(p.value) AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2)),
                CAST(0 AS DECIMAL(18, 2))) AS revenue, p.currency
FROM purchases p LEFT JOIN ranked r ON r.purchase_id = p.id AND r.rn = 1
