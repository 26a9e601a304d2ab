-- Matched (curated order, curated product) pairs per category.
SELECT p.category, count(*) AS orders
FROM ({{_curated_orders}}) o JOIN ({{_curated_products}}) p ON o.product_id = p.product_id
GROUP BY p.category
