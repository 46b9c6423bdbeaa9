-- Returning visitors 0 to 28 days after their first-seen day, per pixel and cohort.
WITH a AS (SELECT DISTINCT pixel_id, p_cid, activity_date FROM ({{user_activity_daily}})),
c AS (SELECT pixel_id, p_cid, min(activity_date) AS cohort_date FROM a GROUP BY ALL),
sizes AS (SELECT pixel_id, cohort_date, count(*) AS cohort_size FROM c GROUP BY ALL),
r AS (
  SELECT a.pixel_id, c.cohort_date, CAST(date_diff('day', CAST(c.cohort_date AS DATE), CAST(a.activity_date AS DATE))
                                         AS INTEGER) AS day_offset
  FROM a JOIN c ON a.pixel_id = c.pixel_id AND a.p_cid = c.p_cid)
SELECT r.pixel_id, r.cohort_date, r.day_offset, s.cohort_size, count(*) AS returning,
       count(*) / s.cohort_size AS rate
FROM r JOIN sizes s ON s.pixel_id = r.pixel_id AND s.cohort_date = r.cohort_date
WHERE r.day_offset BETWEEN 0 AND 28
GROUP BY r.pixel_id, r.cohort_date, r.day_offset, s.cohort_size
