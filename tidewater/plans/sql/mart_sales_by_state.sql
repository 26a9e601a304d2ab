-- Total mart sales per state, rounded to cents.
SELECT state, round(sum(amount), 2)::DECIMAL(22,2) AS total_sales FROM {{_mart}} m GROUP BY state
