-- Latest catalog record per catalog and product over the 28 days ending on the last date present.
WITH c AS (
  SELECT DISTINCT id, log_date_time, catalog.*,
         CASE WHEN regexp_full_match(log_date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?') THEN try_cast(log_date_time AS TIMESTAMP) END AS ts
  FROM pixel_events WHERE catalog IS NOT NULL),
f AS (SELECT * FROM c WHERE catalog_id IS NOT NULL AND content_ids IS NOT NULL AND ts IS NOT NULL),
w AS (SELECT * FROM f WHERE CAST(ts AS DATE) BETWEEN (SELECT max(CAST(ts AS DATE)) FROM f) - 27
                                                  AND (SELECT max(CAST(ts AS DATE)) FROM f)),
r AS (SELECT *, row_number() OVER (PARTITION BY catalog_id, content_ids ORDER BY ts DESC, id DESC) AS rn FROM w)
SELECT catalog_id, content_ids AS content_id, pixel_id, log_date_time, strftime(ts, '%H') AS hour,
       availability, description, image_link, link, product_type, content_name, content_category, brand,
       content_type, value, currency
FROM r WHERE rn = 1
