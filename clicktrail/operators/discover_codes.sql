-- Media, channel and campaign codes used in touches but absent from the dimensions.
WITH touches AS ({{classify_touches}}),
codes AS (
  SELECT 'media' AS kind, media_id AS code, process_date FROM touches WHERE process_date IS NOT NULL
  UNION ALL SELECT 'channel', channel_id, process_date FROM touches WHERE process_date IS NOT NULL
  UNION ALL SELECT 'campaign', campaign_id, process_date FROM touches WHERE process_date IS NOT NULL)
SELECT kind, code, min(process_date) AS first_seen_date, count(*) AS touches
FROM codes c
WHERE code IS NOT NULL AND code <> ''
  AND NOT (kind = 'media' AND code IN (SELECT media_id FROM dim_media WHERE media_id IS NOT NULL))
  AND NOT (kind = 'channel' AND code IN (SELECT channel_id FROM dim_channel WHERE channel_id IS NOT NULL))
  AND NOT (kind = 'campaign' AND code IN (SELECT campaign_id FROM dim_campaign WHERE campaign_id IS NOT NULL))
GROUP BY kind, code
