-- Sessions and visitors per day, pixel and visit-length bucket.
SELECT strftime(session_start, '%Y-%m-%d') AS activity_date, pixel_id,
       CAST(CASE WHEN duration >= 1800 THEN 1800 WHEN duration >= 600 THEN 600 WHEN duration >= 180 THEN 180
                 WHEN duration >= 60 THEN 60 WHEN duration >= 30 THEN 30 WHEN duration >= 10 THEN 10 ELSE 0 END
            AS INTEGER) AS bucket_seconds,
       count(*) AS sessions, count(DISTINCT p_cid) AS visitors
FROM ({{visit_sessions}})
GROUP BY ALL
