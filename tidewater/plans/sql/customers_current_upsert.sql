-- Per integer customer id, the raw record of its latest file (ties: greatest record, NULL lowest).
WITH u AS (
  SELECT TRY_CAST(trim(customer_id) AS BIGINT) AS id,
         TRY_CAST(regexp_extract(source_file, '_([^_]*)\.csv$', 1) AS DATE) AS fd, *
  FROM raw_customers WHERE regexp_full_match(trim(customer_id), '[0-9]+'))
SELECT id AS customer_id, first_name, last_name, email, phone, signup_date, country, state, postal_code,
       is_active, loyalty_points, source_file
FROM u
QUALIFY row_number() OVER (
  PARTITION BY id
  ORDER BY fd DESC NULLS LAST, customer_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
           email DESC NULLS LAST, phone DESC NULLS LAST, signup_date DESC NULLS LAST, country DESC NULLS LAST,
           state DESC NULLS LAST, postal_code DESC NULLS LAST, is_active DESC NULLS LAST,
           loyalty_points DESC NULLS LAST, source_file DESC NULLS LAST) = 1
