-- Per digit order id, the raw record of its latest file (ties: greatest record, NULL lowest).
WITH u AS (
  SELECT TRY_CAST(regexp_extract(source_file, '_([^_]*)\.csv$', 1) AS DATE) AS fd, *
  FROM raw_orders WHERE regexp_full_match(order_id, '[0-9]+'))
SELECT order_id, customer_id, product_id, order_status, source_file
FROM u
QUALIFY row_number() OVER (
  PARTITION BY order_id
  ORDER BY fd DESC NULLS LAST, order_id DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
           order_date DESC NULLS LAST, ship_date DESC NULLS LAST, quantity DESC NULLS LAST,
           unit_price DESC NULLS LAST, discount_pct DESC NULLS LAST, total_amount DESC NULLS LAST,
           payment_method DESC NULLS LAST, order_status DESC NULLS LAST, source_file DESC NULLS LAST) = 1
