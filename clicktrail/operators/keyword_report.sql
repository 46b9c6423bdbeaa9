-- Daily search keywords per pixel and portal: touches and distinct visitors.
WITH touches AS ({{classify_touches}})
SELECT process_date, pixel_id, media_id, utm_term AS keyword, count(*) AS touches, count(DISTINCT p_cid) AS visitors
FROM touches WHERE conversion_rawdata_type_code = 'CRT005' AND process_date IS NOT NULL AND utm_term <> ''
GROUP BY ALL
