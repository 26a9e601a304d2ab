-- Gaps and frequent values of every column of the raw retail feeds.
WITH cells AS (
  SELECT 'customers' AS feed, unnest(['customer_id', 'first_name', 'last_name', 'email', 'phone', 'signup_date', 'country', 'state', 'postal_code', 'is_active', 'loyalty_points', 'source_file']) AS column_name,
         unnest([customer_id, first_name, last_name, email, phone, signup_date, country, state, postal_code, is_active, loyalty_points, source_file]) AS value FROM raw_customers
  UNION ALL
  SELECT 'orders' AS feed, unnest(['order_id', 'customer_id', 'product_id', 'order_date', 'ship_date', 'quantity', 'unit_price', 'discount_pct', 'total_amount', 'payment_method', 'order_status', 'source_file']) AS column_name,
         unnest([order_id, customer_id, product_id, order_date, ship_date, quantity, unit_price, discount_pct, total_amount, payment_method, order_status, source_file]) AS value FROM raw_orders
  UNION ALL
  SELECT 'products' AS feed, unnest(['product_id', 'product_name', 'category', 'brand', 'price', 'cost', 'stock_quantity', 'weight_kg', 'created_date', 'is_active', 'source_file']) AS column_name,
         unnest([product_id, product_name, category, brand, price, cost, stock_quantity, weight_kg, created_date, is_active, source_file]) AS value FROM raw_products
), counts AS (
  SELECT feed, column_name, value, count(*) AS n,
         value IS NULL OR upper(trim(value, ' ')) IN ('', 'NULL', 'N/A') AS gap
  FROM cells GROUP BY ALL
)
SELECT feed, column_name, sum(n)::BIGINT AS rows, coalesce(sum(n) FILTER (gap), 0)::BIGINT AS missing,
       count(*) FILTER (NOT gap) AS distinct_values,
       arg_min(value, struct_pack(n := -n, v := encode(value))) FILTER (NOT gap) AS top_value,
       coalesce(max(n) FILTER (NOT gap), 0) AS top_count,
       coalesce(max(length(value)) FILTER (NOT gap), 0)::INTEGER AS max_length
FROM counts GROUP BY feed, column_name
