-- Product pairs with at least five common buyers.
WITH b AS (SELECT DISTINCT customer_id, product_id FROM ({{_curated_orders}}) o),
n AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY product_id),
pairs AS (
  SELECT x.product_id, y.product_id AS other_product_id, count(*) AS customers
  FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id
  GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT p.*, customers / n.buyers AS confidence,
       (customers / n.buyers) / (m.buyers / (SELECT count(DISTINCT customer_id) FROM b)) AS lift
FROM pairs p JOIN n ON n.product_id = p.product_id JOIN n m ON m.product_id = p.other_product_id
