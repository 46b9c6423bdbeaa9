-- Each active site with the saved UTM channels and campaigns of its owners.
SELECT w.web_id, w.catalog_id, c.channel_id,
       coalesce(c.utm_medium, '') AS utm_medium, coalesce(c.utm_source, '') AS utm_source,
       coalesce(c.utm_term, '') AS utm_term, coalesce(c.utm_content, '') AS utm_content,
       coalesce(u.utm_campaign, '') AS utm_campaign
FROM dim_web w
JOIN dim_user_web uw ON uw.web_id = w.web_id
JOIN dim_channel c ON c.regist_id = uw.user_id
JOIN dim_channel_utm u ON u.channel_id = c.channel_id
WHERE w.use_yn = 'Y' AND w.del_yn = 'N'
  AND uw.use_yn = 'Y' AND uw.del_yn = 'N'
  AND c.use_yn = 'Y' AND c.del_yn = 'N' AND c.save_type_code = 'STC001'
  AND u.use_yn = 'Y' AND u.del_yn = 'N'
