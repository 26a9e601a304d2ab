-- Curated customers with no curated order.
SELECT DISTINCT customer_id FROM ({{_curated_customers}}) c
WHERE customer_id NOT IN (SELECT TRY_CAST(customer_id AS BIGINT) FROM ({{_curated_orders}}) o
                          WHERE TRY_CAST(customer_id AS BIGINT) IS NOT NULL)
