-- Every page view and ad click labelled with its traffic-source types (the 21-column touch rows).
-- URLs are read as java.net.URI reads them: a space, a control character, one of "<>\^`{|}[] or a '%'
-- without two hex digits makes the URL invalid (no host, no parameters); a host must be a valid
-- hostname or IPv4 address; query parameters are the first occurrence, not decoded.
WITH pv AS (
  SELECT DISTINCT id, log_date_time, iso_date, page_view.p_cid AS p_cid, page_view.catalog_id AS catalog_id,
         page_view.pixel_id AS pixel_id, page_view.referrer AS referrer, page_view.user_agent AS user_agent,
         page_view.href AS href
  FROM pixel_events WHERE page_view IS NOT NULL),
urls AS (
  SELECT *,
    href IS NOT NULL AND NOT regexp_matches(href, '[\x00-\x20"<>\\^`{|}\[\]\x7F]')
      AND NOT regexp_matches(href, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')
      AND NOT regexp_matches(href, '#.*#') AS href_ok,
    referrer IS NOT NULL AND NOT regexp_matches(referrer, '[\x00-\x20"<>\\^`{|}\[\]\x7F]')
      AND NOT regexp_matches(referrer, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')
      AND NOT regexp_matches(referrer, '#.*#') AS ref_ok
  FROM pv),
parts AS (
  SELECT *,
    CASE WHEN href_ok THEN regexp_extract(regexp_replace(regexp_extract(href, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1), '^.*@', ''), '^([^:]*)(:[0-9]*)?$', 1) END AS href_host0,
    CASE WHEN ref_ok THEN regexp_extract(regexp_replace(regexp_extract(referrer, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1), '^.*@', ''), '^([^:]*)(:[0-9]*)?$', 1) END AS ref_host0,
    CASE WHEN href_ok AND NOT regexp_matches(href, '^[A-Za-z][A-Za-z0-9+.-]*:[^/]') AND strpos(href, '?') > 0
         THEN regexp_extract(href, '^[^?#]*\?([^#]*)', 1) END AS href_query,
    CASE WHEN ref_ok AND NOT regexp_matches(referrer, '^[A-Za-z][A-Za-z0-9+.-]*:[^/]') AND strpos(referrer, '?') > 0
         THEN regexp_extract(referrer, '^[^?#]*\?([^#]*)', 1) END AS ref_query
  FROM urls),
hosts AS (
  SELECT *,
    CASE WHEN regexp_full_match(href_host0, '(([A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?)\.)*[A-Za-z]([A-Za-z0-9-]*[A-Za-z0-9])?\.?')
           OR regexp_full_match(href_host0, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+') THEN href_host0 END AS href_host,
    CASE WHEN regexp_full_match(ref_host0, '(([A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?)\.)*[A-Za-z]([A-Za-z0-9-]*[A-Za-z0-9])?\.?')
           OR regexp_full_match(ref_host0, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+') THEN ref_host0 END AS ref_host
  FROM parts),
f AS (
  SELECT *,
    CASE WHEN strpos(href_host, '.') > 0 THEN regexp_extract(href_host, '[^.]*\.[^.]*$') ELSE href_host END AS href_site,
    CASE WHEN strpos(ref_host, '.') > 0 THEN regexp_extract(ref_host, '[^.]*\.[^.]*$') ELSE ref_host END AS ref_site,
    CASE WHEN regexp_full_match(log_date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?')
         THEN strftime(try_cast(log_date_time AS TIMESTAMP), '%Y-%m-%d') END AS process_date,
    CASE WHEN contains(user_agent, 'iPhone') OR contains(user_agent, 'Android') OR contains(user_agent, 'Windows Phone')
         THEN 'PMC001' ELSE 'PMC002' END AS device_type_code,
    coalesce(contains(href, 'linkId=lnk'), false) AS tagged
  FROM hosts),
g AS (
  SELECT *,
    coalesce(ref_site IS NOT NULL AND href_site IS NOT NULL AND ref_site <> href_site AND trim(referrer) <> ''
             AND NOT contains(referrer, 'utm') AND NOT tagged, false) AS organic,
    coalesce(contains(ref_host, 'search') AND (contains(ref_host, 'naver.c') OR contains(ref_host, 'daum.net')
             OR contains(ref_host, 'google.c')), false) AS portal,
    coalesce(contains(ref_host, 'google.c') OR (contains(ref_host, 'search') AND (contains(ref_host, 'naver.c')
             OR contains(ref_host, 'daum.net'))), false) AS search_host,
    CASE WHEN contains(referrer, 'naver.c') THEN split_part(string_split(referrer, 'query=')[-1], '&', 1)
         WHEN contains(referrer, 'daum.net') THEN split_part(string_split(referrer, 'q=')[-1], '&', 1) END AS kw_raw,
    coalesce(regexp_extract(ref_query, '(?:^|&)utm_medium=([^&]*)', 1), '') AS u_medium,
    coalesce(regexp_extract(ref_query, '(?:^|&)utm_source=([^&]*)', 1), '') AS u_source,
    coalesce(regexp_extract(ref_query, '(?:^|&)utm_campaign=([^&]*)', 1), '') AS u_campaign,
    coalesce(regexp_extract(ref_query, '(?:^|&)utm_term=([^&]*)', 1), '') AS u_term,
    coalesce(regexp_extract(ref_query, '(?:^|&)utm_content=([^&]*)', 1), '') AS u_content
  FROM f),
channels AS (
  SELECT w.catalog_id, coalesce(c.utm_medium, '') AS utm_medium, coalesce(c.utm_source, '') AS utm_source,
         coalesce(u.utm_campaign, '') AS utm_campaign, coalesce(c.utm_term, '') AS utm_term,
         coalesce(c.utm_content, '') AS utm_content, min(c.channel_id) AS channel_id
  FROM dim_web w
  JOIN dim_user_web uw ON uw.web_id = w.web_id
  JOIN dim_channel c ON c.regist_id = uw.user_id
  JOIN dim_channel_utm u ON u.channel_id = c.channel_id
  WHERE w.use_yn = 'Y' AND w.del_yn = 'N' AND uw.use_yn = 'Y' AND uw.del_yn = 'N'
    AND c.use_yn = 'Y' AND c.del_yn = 'N' AND c.save_type_code = 'STC001' AND u.use_yn = 'Y' AND u.del_yn = 'N'
  GROUP BY ALL),
landing AS (
  SELECT process_date, pixel_id, catalog_id, p_cid, 'CRT001' AS conversion_rawdata_type_code, device_type_code,
         coalesce(regexp_extract(href_query, '(?:^|&)mediaId=([^&]*)', 1), '') AS media_id,
         coalesce(regexp_extract(href_query, '(?:^|&)channelId=([^&]*)', 1), '') AS channel_id,
         coalesce(regexp_extract(href_query, '(?:^|&)productsId=([^&]*)', 1), '') AS products_id,
         coalesce(regexp_extract(href_query, '(?:^|&)campaignId=([^&]*)', 1), '') AS campaign_id,
         coalesce(regexp_extract(href_query, '(?:^|&)linkId=([^&]*)', 1), '') AS link_id,
         '' AS utm_medium, '' AS utm_source, '' AS utm_campaign, '' AS utm_term,
         coalesce(regexp_extract(href_query, '(?:^|&)uuId=([^&]*)', 1), '') AS utm_content,
         id AS ids, '' AS href, referrer, log_date_time, iso_date
  FROM g WHERE href LIKE '%linkId=lnk_%'),
direct AS (
  SELECT process_date, pixel_id, catalog_id, p_cid, 'CRT002', device_type_code, '', 'chn_direct', '', '', '',
         '', '', '', '', '', id, href, referrer, log_date_time, iso_date
  FROM g WHERE referrer IS NOT NULL AND trim(referrer) = '' AND href IS NOT NULL AND NOT tagged),
referral AS (
  SELECT process_date, pixel_id, catalog_id, p_cid, 'CRT003', device_type_code,
         CASE WHEN contains(referrer, 'naver.c') THEN 'mda_naver' WHEN contains(referrer, 'daum.net') THEN 'mda_daum'
              WHEN contains(referrer, 'facebook.c') THEN 'mda_facebook'
              WHEN contains(referrer, 'instagram.c') THEN 'mda_instagram'
              WHEN contains(referrer, 'twitter.c') THEN 'mda_twitter' ELSE '' END,
         'chn_referral', '', '', '', '', '', '', '', '', id, href, referrer, log_date_time, iso_date
  FROM g WHERE organic AND NOT portal),
utm AS (
  SELECT process_date, pixel_id, g.catalog_id, p_cid, 'CRT004', device_type_code, '', coalesce(ch.channel_id, ''),
         '', '', '', u_medium, u_source, u_campaign, u_term, u_content, id, href, referrer, log_date_time, iso_date
  FROM g LEFT JOIN channels ch
    ON ch.utm_medium = u_medium AND ch.utm_source = u_source AND ch.utm_campaign = u_campaign
   AND ch.utm_term = u_term AND ch.utm_content = u_content AND ch.catalog_id IS NOT DISTINCT FROM g.catalog_id
  WHERE contains(referrer, 'utm')),
search AS (
  SELECT process_date, pixel_id, catalog_id, p_cid, 'CRT005', device_type_code,
         CASE WHEN contains(referrer, 'naver.c') THEN 'mda_naver' WHEN contains(referrer, 'daum.net') THEN 'mda_daum'
              ELSE 'mda_google' END,
         'chn_search', '', '', '', '', '', '',
         CASE WHEN kw_raw IS NULL THEN ''
              WHEN regexp_matches(kw_raw, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') THEN ''
              ELSE url_decode(replace(kw_raw, '+', ' ')) END,
         '', id, href, referrer, log_date_time, iso_date
  FROM g WHERE organic AND search_host),
clicks AS (
  SELECT DISTINCT * FROM ad_clicks),
click AS (
  SELECT CASE WHEN regexp_full_match(log_date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?')
              THEN strftime(try_cast(log_date_time AS TIMESTAMP), '%Y-%m-%d') END,
         pixel_id, catalog_id, p_cid, 'CRT006',
         CASE WHEN contains(user_agent, 'iPhone') OR contains(user_agent, 'Android') OR contains(user_agent, 'Windows Phone')
              THEN 'PMC001' ELSE 'PMC002' END,
         coalesce(media_id, ''), coalesce(channel_id, ''), coalesce(products_id, ''), coalesce(campaign_id, ''),
         coalesce(link_id, ''), '', '', '', '', uu_id, id, '', '', log_date_time, iso_date_time
  FROM clicks)
SELECT * FROM landing
UNION ALL SELECT * FROM direct
UNION ALL SELECT * FROM referral
UNION ALL SELECT * FROM utm
UNION ALL SELECT * FROM search
UNION ALL SELECT * FROM click
