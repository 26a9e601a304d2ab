-- One largest curated order per customer (ties: smaller order id, then later date).
SELECT customer_id, order_id, order_date, total_amount FROM ({{_curated_orders}}) o
QUALIFY row_number() OVER (PARTITION BY customer_id
                           ORDER BY total_amount DESC, TRY_CAST(order_id AS BIGINT), order_date DESC) = 1
