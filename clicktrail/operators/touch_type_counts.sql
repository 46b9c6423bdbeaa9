-- Touches and distinct visitors per date and traffic type.
WITH touches AS ({{classify_touches}})
SELECT process_date, conversion_rawdata_type_code, count(*) AS touches, count(DISTINCT p_cid) AS visitors
FROM touches GROUP BY ALL
