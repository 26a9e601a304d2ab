-- Curated products absent from every curated order.
SELECT DISTINCT product_id FROM ({{_curated_products}}) p
WHERE product_id NOT IN (SELECT product_id FROM ({{_curated_orders}}) o)
