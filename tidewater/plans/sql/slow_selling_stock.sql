-- The twenty stocked products that sold the fewest units.
WITH products AS (
  SELECT product_id, product_name, stock_quantity, cost
  FROM {{_latest_products}} p WHERE stock_quantity > 0
), sold AS (SELECT product_id, sum(quantity) AS units FROM ({{sales_warehouse_load}}) o GROUP BY product_id)
SELECT product_id, product_name, coalesce(units, 0)::BIGINT AS units_sold, stock_quantity,
       (stock_quantity * cost)::DECIMAL(21,2) AS stock_value
FROM products LEFT JOIN sold USING (product_id)
ORDER BY units_sold, stock_value DESC, product_id LIMIT 20
