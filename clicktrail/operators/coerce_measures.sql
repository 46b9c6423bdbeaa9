-- Text prices of product events as decimals, 0 when NULL or unreadable.
WITH e AS (
  SELECT DISTINCT id, event_code, view_content.value AS value FROM pixel_events WHERE view_content IS NOT NULL
  UNION ALL
  SELECT DISTINCT id, event_code, add_to_cart.value FROM pixel_events WHERE add_to_cart IS NOT NULL
  UNION ALL
  SELECT DISTINCT id, event_code, purchased.value FROM pixel_events WHERE purchased IS NOT NULL)
SELECT id, event_code, value,
       coalesce(try_cast(round(try_cast(trim(value) AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2)),
                CAST(0 AS DECIMAL(18, 2))) AS amount
FROM e
