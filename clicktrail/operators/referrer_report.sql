-- Daily referring hosts and paths per pixel and medium.
WITH touches AS ({{classify_touches}}),
r AS (
  SELECT *, regexp_extract(regexp_replace(regexp_extract(referrer, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1), '^.*@', ''),
                           '^([^:]*)(:[0-9]*)?$', 1) AS referrer_host,
         regexp_extract(referrer, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS referrer_path
  FROM touches WHERE conversion_rawdata_type_code = 'CRT003' AND process_date IS NOT NULL)
SELECT process_date, pixel_id, media_id, referrer_host, referrer_path, count(*) AS touches,
       count(DISTINCT p_cid) AS visitors
FROM r GROUP BY ALL
