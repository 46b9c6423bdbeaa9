-- Export lines that aren't one JSON object with an id and a valid time, with the first reason that applies.
WITH l AS (
  SELECT 'pixel_event_lines' AS source_table, line_id, file_name, line FROM pixel_event_lines
  UNION ALL SELECT 'ad_click_lines', line_id, file_name, line FROM ad_click_lines),
o AS (SELECT *, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS record FROM l),
r AS (
  SELECT *, CASE WHEN record IS NULL THEN 'malformed'
                 WHEN coalesce(trim(record ->> '$.id'), '') = '' THEN 'no_id'
                 WHEN NOT coalesce(regexp_full_match(record ->> '$.log_date_time', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?'), false)
                   OR try_cast(record ->> '$.log_date_time' AS TIMESTAMP) IS NULL THEN 'bad_time' END AS reason FROM o)
SELECT source_table, line_id, file_name, reason, line FROM r WHERE reason IS NOT NULL
