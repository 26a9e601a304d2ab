-- Curated orders with customer and product attributes, days to ship and margin.
SELECT o.order_id, o.customer_id, o.product_id, o.order_date, o.quantity, o.total_amount,
       c.last_name, c.country, p.category, p.cost,
       (o.ship_date - o.order_date)::INTEGER AS days_to_ship,
       (o.total_amount - o.quantity * p.cost)::DECIMAL(22,2) AS margin
FROM ({{_curated_orders}}) o
LEFT JOIN ({{_curated_customers}}) c ON c.customer_id = TRY_CAST(o.customer_id AS BIGINT)
LEFT JOIN ({{_curated_products}}) p ON p.product_id = o.product_id
