-- Sessions of known visitors (gap over 30 minutes starts one) with counts, device, source and money.
WITH touches AS ({{classify_touches}}),
ev AS (
  SELECT DISTINCT id, 'page_view' AS kind, log_date_time, page_view.pixel_id AS pixel_id, page_view.p_cid AS p_cid,
         page_view.user_agent AS user_agent, CAST(NULL AS VARCHAR) AS value
  FROM pixel_events WHERE page_view IS NOT NULL
  UNION ALL
  SELECT DISTINCT id, 'view_content', log_date_time, view_content.pixel_id, view_content.p_cid,
         view_content.user_agent, view_content.value FROM pixel_events WHERE view_content IS NOT NULL
  UNION ALL
  SELECT DISTINCT id, 'add_to_cart', log_date_time, add_to_cart.pixel_id, add_to_cart.p_cid,
         add_to_cart.user_agent, add_to_cart.value FROM pixel_events WHERE add_to_cart IS NOT NULL
  UNION ALL
  SELECT DISTINCT id, 'purchased', log_date_time, purchased.pixel_id, purchased.p_cid,
         purchased.user_agent, purchased.value FROM pixel_events WHERE purchased IS NOT NULL),
t AS (
  SELECT *, CASE WHEN regexp_full_match(log_date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?')
                 THEN try_cast(log_date_time AS TIMESTAMP) END AS ts,
         CASE WHEN contains(user_agent, 'iPhone') OR contains(user_agent, 'Android') OR contains(user_agent, 'Windows Phone')
              THEN 'PMC001' ELSE 'PMC002' END AS device,
         coalesce(try_cast(round(try_cast(trim(value) AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2)),
                  CAST(0 AS DECIMAL(18, 2))) AS amount
  FROM ev),
e AS (SELECT * FROM t WHERE pixel_id IS NOT NULL AND p_cid IS NOT NULL AND ts IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_s
  FROM e WINDOW w AS (PARTITION BY pixel_id, p_cid ORDER BY ts, id)),
s AS (
  SELECT *, sum(new_s) OVER (PARTITION BY pixel_id, p_cid ORDER BY ts, id ROWS UNBOUNDED PRECEDING) AS sno FROM g),
src AS (
  SELECT s.pixel_id, s.p_cid, s.sno,
         arg_min(struct_pack(type := tt.conversion_rawdata_type_code, media_id := tt.media_id,
                             channel_id := tt.channel_id, products_id := tt.products_id,
                             campaign_id := tt.campaign_id, link_id := tt.link_id),
                 (s.ts, -CAST(substr(tt.conversion_rawdata_type_code, 4) AS INTEGER), tt.ids)) AS src
  FROM s JOIN touches tt ON tt.ids = s.id AND s.kind = 'page_view'
   AND tt.conversion_rawdata_type_code IN ('CRT001', 'CRT002', 'CRT003', 'CRT004', 'CRT005')
  GROUP BY s.pixel_id, s.p_cid, s.sno),
agg AS (
  SELECT pixel_id, p_cid, sno, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
         count(*) FILTER (WHERE kind = 'page_view') AS page_views,
         count(*) FILTER (WHERE kind = 'view_content') AS view_contents,
         count(*) FILTER (WHERE kind = 'add_to_cart') AS add_to_carts,
         count(*) FILTER (WHERE kind = 'purchased') AS purchases,
         arg_min(device, (ts, id)) AS device_type_code,
         coalesce(sum(amount) FILTER (WHERE kind = 'view_content'), 0) AS view_content_value,
         coalesce(sum(amount) FILTER (WHERE kind = 'add_to_cart'), 0) AS add_to_cart_value,
         coalesce(sum(amount) FILTER (WHERE kind = 'purchased'), 0) AS purchased_value
  FROM s GROUP BY pixel_id, p_cid, sno)
SELECT a.pixel_id, a.p_cid, a.session_start, a.session_end,
       CAST((epoch_us(a.session_end) - epoch_us(a.session_start)) // 1000000 AS BIGINT) AS duration,
       a.events, a.page_views, a.view_contents, a.add_to_carts, a.purchases,
       CAST(CASE WHEN a.events = 1 THEN 1 ELSE 0 END AS BIGINT) AS bounce, a.device_type_code,
       coalesce(src.src.type, 'CRT002') AS conversion_rawdata_type_code,
       coalesce(src.src.media_id, '') AS media_id, coalesce(src.src.channel_id, 'chn_direct') AS channel_id,
       coalesce(src.src.products_id, '') AS products_id, coalesce(src.src.campaign_id, '') AS campaign_id,
       coalesce(src.src.link_id, '') AS link_id,
       CAST(a.view_content_value AS DECIMAL(18, 2)) AS view_content_value,
       CAST(a.add_to_cart_value AS DECIMAL(18, 2)) AS add_to_cart_value,
       CAST(a.purchased_value AS DECIMAL(18, 2)) AS purchased_value
FROM agg a LEFT JOIN src ON src.pixel_id = a.pixel_id AND src.p_cid = a.p_cid AND src.sno = a.sno
