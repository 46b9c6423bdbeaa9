-- Distinct clicks whose address starts with no active carrier band.
SELECT DISTINCT c.*
FROM ad_clicks c
WHERE NOT EXISTS (
  SELECT 1 FROM dim_region_mobile_ip b
  WHERE b.use_yn = 'Y' AND b.del_yn = 'N' AND starts_with(c.http_remote_address, b.ip_band))
