-- Curated order rows per product.
SELECT product_id, count(*) AS order_count FROM ({{_curated_orders}}) o GROUP BY product_id
