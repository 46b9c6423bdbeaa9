-- Daily new visitors and first-day activity per pixel and link key.
SELECT activity_date, pixel_id, media_id, channel_id, products_id, campaign_id, link_id,
       count(DISTINCT p_cid) AS visitors, CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(bounces) AS BIGINT) AS bounces,
       CAST(sum(duration) AS BIGINT) AS duration, CAST(sum(page_views) AS BIGINT) AS page_views,
       CAST(sum(view_contents) AS BIGINT) AS view_contents, CAST(sum(add_to_carts) AS BIGINT) AS add_to_carts,
       CAST(sum(purchases) AS BIGINT) AS purchases, CAST(sum(view_content_value) AS DECIMAL(18, 2)) AS view_content_value,
       CAST(sum(add_to_cart_value) AS DECIMAL(18, 2)) AS add_to_cart_value,
       CAST(sum(purchased_value) AS DECIMAL(18, 2)) AS purchased_value
FROM ({{new_users}})
GROUP BY ALL
