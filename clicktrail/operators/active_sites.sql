-- Active sites with a usable pixel id.
SELECT web_id, pixel_id, catalog_id
FROM dim_web
WHERE use_yn = 'Y' AND del_yn = 'N' AND trim(pixel_id) <> ''
