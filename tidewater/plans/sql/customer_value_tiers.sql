-- High / Medium / Low by total curated order amount per ordering customer.
SELECT customer_id,
       CASE WHEN s > 900 THEN 'High' WHEN s > 200 AND s < 900 THEN 'Medium' ELSE 'Low' END AS category
FROM (SELECT customer_id, sum(total_amount) AS s FROM ({{_curated_orders}}) o GROUP BY customer_id)
