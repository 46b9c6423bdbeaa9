-- Daily UTM arrivals per pixel, UTM source, medium and campaign, and the resolved channel.
SELECT process_date, pixel_id, utm_source, utm_medium, utm_campaign, channel_id, count(*) AS touches,
       count(DISTINCT p_cid) AS visitors
FROM ({{classify_touches}})
WHERE conversion_rawdata_type_code = 'CRT004' AND process_date IS NOT NULL
GROUP BY ALL
