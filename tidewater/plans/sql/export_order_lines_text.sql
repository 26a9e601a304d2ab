-- 'order_id,customer_id,total' lines of the curated orders, total with two decimals.
SELECT order_id || ',' || customer_id || ',' || printf('%.2f', total_amount) AS line FROM ({{_curated_orders}}) o
