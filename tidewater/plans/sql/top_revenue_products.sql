-- Four products with the highest curated order revenue.
SELECT product_id, sum(total_amount)::DECIMAL(20,2) AS total FROM ({{_curated_orders}}) o
GROUP BY product_id ORDER BY total DESC, product_id LIMIT 4
