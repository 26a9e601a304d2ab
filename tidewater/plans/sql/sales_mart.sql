-- The sales mart rows: deduplicated orders joined to gap-filled customers.
SELECT order_id, customer_id, state, country, amount FROM {{_mart}} m
