-- Mean mart order amount per country, rounded to cents.
SELECT country, round(avg(amount), 2)::DECIMAL(16,2) AS avg_sales FROM {{_mart}} m GROUP BY country
