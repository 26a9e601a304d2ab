-- Versions of each customer's email, phone and points, one per change from file to file.
WITH updates AS (
  SELECT *, TRY_CAST(trim(customer_id, ' ') AS BIGINT) AS id,
         TRY_CAST(regexp_extract(source_file, '_([^_]*)\.csv$', 1) AS DATE) AS file_date
  FROM raw_customers
  WHERE regexp_full_match(trim(customer_id, ' '), '[0-9]+')
), observed AS (
  SELECT * FROM updates WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, file_date ORDER BY
    customer_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
    signup_date DESC NULLS LAST, country DESC NULLS LAST, state DESC NULLS LAST, postal_code DESC NULLS LAST, is_active DESC NULLS LAST,
    loyalty_points DESC NULLS LAST, source_file DESC) = 1
), changes AS (
  SELECT * FROM (
    SELECT *, row_number() OVER w AS n, lag(email) OVER w AS e, lag(phone) OVER w AS p, lag(loyalty_points) OVER w AS l
    FROM observed WINDOW w AS (PARTITION BY id ORDER BY file_date))
  WHERE n = 1 OR email IS DISTINCT FROM e OR phone IS DISTINCT FROM p OR loyalty_points IS DISTINCT FROM l
)
SELECT id AS customer_id, email, phone, loyalty_points, file_date AS valid_from, lead(file_date) OVER w AS valid_to,
       row_number() OVER w AS version, lead(file_date) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY id ORDER BY file_date)
