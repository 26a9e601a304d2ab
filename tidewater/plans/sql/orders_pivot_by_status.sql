-- Monthly curated order revenue, one column per status.
SELECT strftime(order_date, '%Y-%m') AS month,
       sum(total_amount) FILTER (WHERE order_status = 'Delivered')::DECIMAL(20,2) AS Delivered,
       sum(total_amount) FILTER (WHERE order_status = 'Shipped')::DECIMAL(20,2) AS Shipped,
       sum(total_amount) FILTER (WHERE order_status = 'Pending')::DECIMAL(20,2) AS Pending,
       sum(total_amount) FILTER (WHERE order_status = 'Cancelled')::DECIMAL(20,2) AS Cancelled,
       sum(total_amount) FILTER (WHERE order_status = 'Returned')::DECIMAL(20,2) AS Returned
FROM ({{_curated_orders}}) o GROUP BY 1
