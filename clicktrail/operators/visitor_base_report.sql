-- Visitors seen up to each day per pixel, counted anew from all activity up to that day.
WITH a AS MATERIALIZED ({{user_activity_daily}}),
d AS (SELECT strftime(unnest(generate_series(min(CAST(activity_date AS DATE)), max(CAST(activity_date AS DATE)), INTERVAL 1 DAY)),
                      '%Y-%m-%d') AS snapshot_date FROM a),
s AS (SELECT snapshot_date, pixel_id, p_cid, min(activity_date) AS first_date, max(activity_date) AS last_date,
             sum(purchases) AS purchases, sum(purchased_value) AS revenue
      FROM d JOIN a ON activity_date <= snapshot_date GROUP BY ALL)
SELECT snapshot_date, pixel_id, count(*) AS visitors, count(*) FILTER (WHERE first_date = snapshot_date) AS new_visitors,
       count(*) FILTER (WHERE last_date = snapshot_date) AS active_visitors, count(*) FILTER (WHERE purchases > 0) AS buyers,
       CAST(sum(revenue) AS DECIMAL(18, 2)) AS revenue
FROM s GROUP BY ALL
