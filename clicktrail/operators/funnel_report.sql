-- Daily distinct visitors per pixel at each funnel stage.
WITH v AS (
  SELECT activity_date, pixel_id, p_cid, max(page_views) > 0 AS pv, max(view_contents) > 0 AS vc,
         max(add_to_carts) > 0 AS ac, max(purchases) > 0 AS pr
  FROM ({{user_activity_daily}}) GROUP BY ALL)
SELECT activity_date, pixel_id, count(*) AS visitors, count(*) FILTER (WHERE pv) AS page_views_visitors,
       count(*) FILTER (WHERE vc) AS view_contents_visitors, count(*) FILTER (WHERE ac) AS add_to_carts_visitors,
       count(*) FILTER (WHERE pr) AS purchases_visitors
FROM v GROUP BY ALL
