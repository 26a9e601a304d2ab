-- Orders per curated customer (id and names), zero when none.
WITH c AS (SELECT DISTINCT customer_id, first_name, last_name FROM ({{_curated_customers}}) x),
o AS (SELECT TRY_CAST(customer_id AS BIGINT) AS cid, count(*) AS n FROM ({{_curated_orders}}) y GROUP BY 1)
SELECT c.customer_id, c.first_name, c.last_name, coalesce(o.n, 0) AS total_orders
FROM c LEFT JOIN o ON o.cid = c.customer_id
