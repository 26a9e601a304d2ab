-- Total curated order amount per curated customer id, 0.00 when none.
WITH c AS (SELECT DISTINCT customer_id FROM ({{_curated_customers}}) x),
o AS (SELECT TRY_CAST(customer_id AS BIGINT) AS cid, sum(total_amount) AS s FROM ({{_curated_orders}}) y GROUP BY 1)
SELECT c.customer_id, coalesce(o.s, 0)::DECIMAL(20,2) AS total_spent FROM c LEFT JOIN o ON o.cid = c.customer_id
