-- Daily orders and revenue per pixel, link key and currency under last-click attribution.
SELECT purchase_date, pixel_id, media_id, channel_id, products_id, campaign_id, link_id, currency,
       count(*) AS orders, CAST(sum(revenue) AS DECIMAL(18, 2)) AS revenue
FROM ({{attribute_purchases}})
GROUP BY ALL
