SELECT DISTINCT * FROM (
  SELECT
    CASE WHEN regexp_full_match(product_id, 'P[0-9]+') THEN product_id END AS product_id,
    trim(product_name, ' ') AS product_name,
    trim(category, ' ') AS category,
    trim(brand, ' ') AS brand,
    CASE WHEN TRY_CAST(replace(price, '$', '') AS DECIMAL(38,18)) >= 0
         THEN TRY_CAST(round(TRY_CAST(replace(price, '$', '') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS price,
    CASE WHEN TRY_CAST(replace(cost, '$', '') AS DECIMAL(38,18)) >= 0
         THEN TRY_CAST(round(TRY_CAST(replace(cost, '$', '') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS cost,
    CASE WHEN regexp_full_match(stock_quantity, '\s*[+-]?[0-9]+\s*') THEN CASE WHEN TRY_CAST(stock_quantity AS INTEGER) < 0 THEN 0 ELSE TRY_CAST(stock_quantity AS INTEGER) END END AS stock_quantity,
    CASE WHEN regexp_full_match(weight_kg, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CASE WHEN TRY_CAST(weight_kg AS DOUBLE) < 0 THEN 0.0 ELSE TRY_CAST(weight_kg AS DOUBLE) END END AS weight_kg,
    CASE WHEN regexp_full_match(replace(created_date, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(replace(created_date, '/', '-') AS DATE) END AS created_date,
    CASE lower(is_active) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active
  FROM raw_products
) p
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL AND brand IS NOT NULL
  AND price IS NOT NULL AND cost IS NOT NULL AND stock_quantity IS NOT NULL AND weight_kg IS NOT NULL
  AND created_date IS NOT NULL AND is_active IS NOT NULL
