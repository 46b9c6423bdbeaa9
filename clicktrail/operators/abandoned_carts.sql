-- The latest cart add per visitor and product in the 28 days up to the last date present, if no purchase follows it.
WITH e AS (
  SELECT DISTINCT id, 'view' AS kind, log_date_time, view_content AS p FROM pixel_events WHERE view_content IS NOT NULL
  UNION ALL
  SELECT DISTINCT id, 'add', log_date_time, add_to_cart FROM pixel_events WHERE add_to_cart IS NOT NULL
  UNION ALL
  SELECT DISTINCT id, 'buy', log_date_time, {'p_ec': purchased.p_ec, 'p_cid': purchased.p_cid, 'catalog_id': purchased.catalog_id,
         'pixel_id': purchased.pixel_id, 'referrer': purchased.referrer, 'user_agent': purchased.user_agent,
         'platform': purchased.platform, 'href': purchased.href, 'content_ids': purchased.content_ids,
         'content_name': purchased.content_name, 'content_category': purchased.content_category,
         'content_type': purchased.content_type, 'value': purchased.value, 'currency': purchased.currency}
  FROM pixel_events WHERE purchased IS NOT NULL),
t AS (
  SELECT id, kind, p.pixel_id AS pixel_id, p.p_cid AS p_cid, p.catalog_id AS catalog_id, p.content_name AS content_name,
         p.value AS value, trim(unnest(string_split(p.content_ids, ','))) AS content_id,
         CASE WHEN regexp_full_match(log_date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?') THEN try_cast(log_date_time AS TIMESTAMP) END AS ts
  FROM e),
v AS (SELECT * FROM t WHERE content_id <> '' AND pixel_id IS NOT NULL AND p_cid IS NOT NULL AND ts IS NOT NULL),
last_day AS (SELECT max(CAST(ts AS DATE)) AS d FROM v),
w AS (SELECT v.* FROM v, last_day WHERE CAST(ts AS DATE) BETWEEN d - 27 AND d),
a AS (SELECT * FROM w WHERE kind = 'add'
      QUALIFY row_number() OVER (PARTITION BY pixel_id, p_cid, content_id ORDER BY ts DESC, id DESC) = 1),
c AS (SELECT DISTINCT id, catalog.*,
             CASE WHEN regexp_full_match(log_date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?') THEN try_cast(log_date_time AS TIMESTAMP) END AS ts
      FROM pixel_events WHERE catalog IS NOT NULL),
f AS (SELECT c.* FROM c, last_day WHERE CAST(ts AS DATE) BETWEEN d - 27 AND d
      QUALIFY row_number() OVER (PARTITION BY catalog_id, content_ids ORDER BY ts DESC, id DESC) = 1)
SELECT a.pixel_id, a.p_cid, a.content_id, a.ts AS last_add_to_cart, a.content_name, a.value AS price,
       f.availability, f.link, f.image_link
FROM a LEFT JOIN f ON f.catalog_id = a.catalog_id AND f.content_ids = a.content_id
WHERE NOT EXISTS (SELECT 1 FROM w b WHERE b.kind = 'buy' AND b.pixel_id = a.pixel_id AND b.p_cid = a.p_cid
                  AND b.content_id = a.content_id AND b.ts >= a.ts)
