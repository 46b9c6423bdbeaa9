-- One row per product line of every purchase, priced from the same position of the price list.
WITH p AS (
  SELECT DISTINCT id, purchased.pixel_id AS pixel_id, purchased.p_cid AS p_cid,
         purchased.currency AS currency, log_date_time,
         string_split(purchased.content_ids, ',') AS ids, string_split(purchased.products_price, ',') AS prices
  FROM pixel_events WHERE purchased IS NOT NULL AND purchased.content_ids IS NOT NULL),
lines AS (
  SELECT *, unnest(generate_series(1, len(ids))) AS pos FROM p)
SELECT id, CAST(pos AS INTEGER) AS position, pixel_id, p_cid, trim(ids[pos]) AS content_id,
       try_cast(round(try_cast(trim(prices[pos]) AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2)) AS price,
       currency, log_date_time
FROM lines
