-- Per visitor and product over the 28 days ending on the last date present: counts and latest details.
WITH e AS (
  SELECT DISTINCT id, 'view_content' AS kind, log_date_time, view_content.pixel_id AS pixel_id,
         view_content.p_cid AS p_cid, view_content.content_ids AS content_ids,
         view_content.content_name AS content_name, view_content.content_category AS content_category,
         view_content.value AS value
  FROM pixel_events WHERE view_content IS NOT NULL
  UNION ALL
  SELECT DISTINCT id, 'add_to_cart', log_date_time, add_to_cart.pixel_id, add_to_cart.p_cid,
         add_to_cart.content_ids, add_to_cart.content_name, add_to_cart.content_category, add_to_cart.value
  FROM pixel_events WHERE add_to_cart IS NOT NULL
  UNION ALL
  SELECT DISTINCT id, 'purchased', log_date_time, purchased.pixel_id, purchased.p_cid,
         purchased.content_ids, purchased.content_name, purchased.content_category, purchased.value
  FROM pixel_events WHERE purchased IS NOT NULL),
t AS (
  SELECT *, CASE WHEN regexp_full_match(log_date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?') THEN try_cast(log_date_time AS TIMESTAMP) END AS ts FROM e),
x AS (
  SELECT *, trim(unnest(string_split(content_ids, ','))) AS content_id
  FROM t WHERE pixel_id IS NOT NULL AND ts IS NOT NULL),
lines AS (SELECT * FROM x WHERE content_id <> '')
, v AS (SELECT * FROM lines WHERE p_cid IS NOT NULL),
w AS (SELECT * FROM v WHERE CAST(ts AS DATE) BETWEEN (SELECT max(CAST(ts AS DATE)) FROM v) - 27
                                                  AND (SELECT max(CAST(ts AS DATE)) FROM v))
SELECT pixel_id, p_cid, content_id,
       count(*) FILTER (WHERE kind = 'view_content') AS view_content,
       count(*) FILTER (WHERE kind = 'add_to_cart') AS add_to_cart,
       count(*) FILTER (WHERE kind = 'purchased') AS purchased,
       arg_max_null(content_name, (ts, id)) AS content_name,
       arg_max_null(content_category, (ts, id)) AS content_category,
       arg_max_null(value, (ts, id)) AS price
FROM w GROUP BY pixel_id, p_cid, content_id
