SELECT DISTINCT * FROM (
  SELECT
    CASE WHEN regexp_full_match(order_id, '[0-9]+') THEN order_id END AS order_id,
    CASE WHEN regexp_full_match(customer_id, '[0-9]+') THEN customer_id END AS customer_id,
    CASE WHEN regexp_full_match(product_id, 'P[0-9]+') THEN product_id END AS product_id,
    CASE WHEN regexp_full_match(replace(order_date, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(replace(order_date, '/', '-') AS DATE) END AS order_date,
    CASE WHEN regexp_full_match(replace(ship_date, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(replace(ship_date, '/', '-') AS DATE) END AS ship_date,
    CASE WHEN regexp_full_match(quantity, '\s*[+-]?[0-9]+\s*') THEN CASE WHEN TRY_CAST(quantity AS INTEGER) < 0 THEN 0 ELSE TRY_CAST(quantity AS INTEGER) END END AS quantity,
    CASE WHEN TRY_CAST(replace(unit_price, '$', '') AS DECIMAL(38,18)) >= 0
         THEN TRY_CAST(round(TRY_CAST(replace(unit_price, '$', '') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS unit_price,
    CASE WHEN regexp_full_match(discount_pct, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(discount_pct AS DOUBLE) END AS discount_pct,
    CASE WHEN TRY_CAST(replace(total_amount, '$', '') AS DECIMAL(38,18)) >= 0
         THEN TRY_CAST(round(TRY_CAST(replace(total_amount, '$', '') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS total_amount,
    payment_method,
    order_status
  FROM raw_orders
) o
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
  AND ship_date IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL AND discount_pct IS NOT NULL
  AND total_amount IS NOT NULL AND payment_method IS NOT NULL AND order_status IS NOT NULL
