-- Lifetime funnel counts, revenue and first and last active dates per visitor.
SELECT pixel_id, p_cid, CAST(sum(page_views) AS BIGINT) AS page_views,
       CAST(sum(view_contents) AS BIGINT) AS view_contents, CAST(sum(add_to_carts) AS BIGINT) AS add_to_carts,
       CAST(sum(purchases) AS BIGINT) AS purchases, CAST(sum(purchased_value) AS DECIMAL(18, 2)) AS revenue,
       min(activity_date) AS first_date, max(activity_date) AS last_date
FROM ({{user_activity_daily}})
GROUP BY pixel_id, p_cid
