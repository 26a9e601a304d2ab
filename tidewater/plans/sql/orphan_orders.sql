-- Curated orders whose customer or product is missing from the curated tables.
WITH o AS (SELECT * FROM ({{_curated_orders}}) x),
flags AS (
  SELECT order_id, customer_id, product_id,
         NOT EXISTS (SELECT 1 FROM ({{_curated_customers}}) c WHERE c.customer_id = TRY_CAST(o.customer_id AS BIGINT)) AS no_c,
         NOT EXISTS (SELECT 1 FROM ({{_curated_products}}) p WHERE p.product_id = o.product_id) AS no_p
  FROM o)
SELECT order_id, customer_id, product_id,
       CASE WHEN no_c AND no_p THEN 'both' WHEN no_c THEN 'customer' ELSE 'product' END AS missing
FROM flags WHERE no_c OR no_p
