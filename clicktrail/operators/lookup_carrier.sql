-- Each distinct click with its longest matching carrier band (ties: smallest company).
WITH bands AS (
  SELECT DISTINCT ip_band, company, network_type FROM dim_region_mobile_ip
  WHERE use_yn = 'Y' AND del_yn = 'N'),
clicks AS (SELECT DISTINCT id, http_remote_address FROM ad_clicks),
ranked AS (
  SELECT c.id, b.ip_band, b.company, b.network_type,
         row_number() OVER (PARTITION BY c.id
                            ORDER BY length(b.ip_band) DESC, b.company, b.network_type) AS rn
  FROM clicks c JOIN bands b ON starts_with(c.http_remote_address, b.ip_band))
SELECT c.id, c.http_remote_address, r.ip_band, r.company, r.network_type
FROM clicks c LEFT JOIN ranked r ON r.id = c.id AND r.rn = 1
