-- Ordering customers scored by the share of customers with a strictly lower value.
WITH c AS (
  SELECT customer_id, max(order_date) AS last_order, count(*) AS orders, sum(total_amount)::DECIMAL(20,2) AS amount
  FROM ({{sales_warehouse_load}}) o WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER ())::INTEGER AS recency,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency,
       (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INTEGER AS monetary
FROM c
