-- Visits split by more than 30 minutes of inactivity, with counts, duration, device and traffic source.
SELECT pixel_id, p_cid, session_start, session_end, duration, events, page_views, view_contents, add_to_carts,
       purchases, bounce, device_type_code, conversion_rawdata_type_code, media_id, channel_id, products_id,
       campaign_id, link_id
FROM ({{visit_sessions}})
