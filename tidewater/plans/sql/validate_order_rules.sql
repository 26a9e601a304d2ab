-- Raw order rows breaking each value rule.
WITH o AS (
  SELECT
    CASE WHEN regexp_full_match(quantity, '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS INTEGER) END AS q,
    CASE WHEN regexp_full_match(discount_pct, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(discount_pct AS DOUBLE) END AS d,
    CASE WHEN regexp_full_match(replace(order_date, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(replace(order_date, '/', '-') AS DATE) END AS od,
    CASE WHEN regexp_full_match(replace(ship_date, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(replace(ship_date, '/', '-') AS DATE) END AS sd,
    TRY_CAST(replace(unit_price, '$', '') AS DECIMAL(38,18)) AS u,
    TRY_CAST(replace(total_amount, '$', '') AS DECIMAL(38,18)) AS t
  FROM raw_orders)
SELECT 'quantity_not_positive' AS rule, count(*) FILTER (WHERE q <= 0) AS violations FROM o
UNION ALL SELECT 'discount_out_of_range', count(*) FILTER (WHERE d < 0 OR d > 100) FROM o
UNION ALL SELECT 'ship_before_order', count(*) FILTER (WHERE sd < od) FROM o
UNION ALL SELECT 'negative_amount', count(*) FILTER (WHERE u < 0 OR t < 0) FROM o
