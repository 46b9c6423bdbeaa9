-- Activity rows on each visitor's first day.
WITH a AS ({{user_activity_daily}})
SELECT * FROM a
WHERE activity_date = (SELECT min(b.activity_date) FROM a b WHERE b.pixel_id = a.pixel_id AND b.p_cid = a.p_cid)
