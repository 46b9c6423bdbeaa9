-- Purchases by the sequence of channels that led to them within 28 days.
WITH touches AS ({{classify_touches}}),
p AS (
  SELECT DISTINCT id, purchased.pixel_id AS pixel_id, purchased.p_cid AS p_cid, purchased.value AS value,
         purchased.currency AS currency, log_date_time
  FROM pixel_events WHERE purchased IS NOT NULL),
pt AS (
  SELECT *, CASE WHEN regexp_full_match(log_date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?')
                 THEN try_cast(log_date_time AS TIMESTAMP) END AS ts FROM p),
purchases AS (SELECT * FROM pt WHERE pixel_id IS NOT NULL AND p_cid IS NOT NULL AND ts IS NOT NULL),
tt AS (
  SELECT *, CASE WHEN regexp_full_match(log_date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?')
                 THEN try_cast(log_date_time AS TIMESTAMP) END AS ts
  FROM touches WHERE conversion_rawdata_type_code <> 'CRT002'),
candidates AS (
  SELECT p.id, coalesce(t.channel_id, '') AS channel, row_number() OVER w AS place, lag(coalesce(t.channel_id, '')) OVER w AS before
  FROM purchases p JOIN tt t ON t.pixel_id = p.pixel_id AND t.p_cid = p.p_cid AND t.ts <= p.ts AND t.ts >= p.ts - INTERVAL 672 HOUR
  WINDOW w AS (PARTITION BY p.id ORDER BY t.ts, t.conversion_rawdata_type_code, t.ids)),
paths AS (
  SELECT id, string_agg(channel, '>' ORDER BY place) AS path, count(*) AS steps
  FROM candidates WHERE before IS NULL OR before <> channel GROUP BY id)
SELECT pixel_id, coalesce(path, 'chn_direct') AS path, currency, CAST(coalesce(steps, 1) AS INTEGER) AS steps, count(*) AS orders,
       CAST(sum(coalesce(try_cast(round(try_cast(trim(value) AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2)), 0)) AS DECIMAL(18, 2)) AS revenue
FROM purchases LEFT JOIN paths USING (id) GROUP BY ALL
