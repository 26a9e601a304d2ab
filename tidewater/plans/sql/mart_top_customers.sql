-- Three customers with the largest mart spend.
SELECT customer_id, sum(amount)::DECIMAL(22,2) AS total_spent FROM {{_mart}} m
GROUP BY customer_id ORDER BY total_spent DESC, customer_id LIMIT 3
