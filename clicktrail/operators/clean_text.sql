-- Product names of product views: e-mail flag and cleaned text.
WITH v AS (
  SELECT DISTINCT id, view_content.content_name AS content_name FROM pixel_events WHERE view_content IS NOT NULL)
SELECT id, content_name,
       coalesce(regexp_matches(content_name, '[A-Za-z0-9_]+@[A-Za-z0-9_]+\.[A-Za-z0-9_]+'), false) AS has_email,
       regexp_replace(regexp_replace(content_name, '[^\x{AC00}-\x{D7A3}A-Za-z0-9 \t\n\v\f\r]', ' ', 'g'),
                      '[ \t\n\v\f\r]{2,}', ' ', 'g') AS clean_name
FROM v
