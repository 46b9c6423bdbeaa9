-- Products bought by the same visitors, the ten with the most common buyers per product.
WITH b AS (
  SELECT DISTINCT pixel_id, p_cid, trim(product) AS content_id
  FROM (SELECT purchased.pixel_id AS pixel_id, purchased.p_cid AS p_cid, unnest(string_split(purchased.content_ids, ',')) AS product
        FROM pixel_events WHERE purchased IS NOT NULL)
  WHERE pixel_id IS NOT NULL AND p_cid IS NOT NULL AND trim(product) <> ''),
n AS (SELECT pixel_id, content_id, count(*) AS buyers FROM b GROUP BY ALL),
c AS (SELECT x.pixel_id, x.content_id, y.content_id AS companion_id, count(*) AS common_buyers
      FROM b x JOIN b y ON x.pixel_id = y.pixel_id AND x.p_cid = y.p_cid AND x.content_id <> y.content_id GROUP BY ALL)
SELECT pixel_id, content_id, companion_id, buyers, common_buyers, common_buyers / buyers AS confidence,
       CAST(rank() OVER (PARTITION BY pixel_id, content_id ORDER BY common_buyers DESC) AS INTEGER) AS companion_rank
FROM c JOIN n USING (pixel_id, content_id)
QUALIFY companion_rank <= 10
