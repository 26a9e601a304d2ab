SELECT DISTINCT * FROM (
  SELECT
    CASE WHEN regexp_full_match(customer_id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(customer_id AS BIGINT) END AS customer_id,
    trim(first_name, ' ') AS first_name,
    trim(last_name, ' ') AS last_name,
    CASE WHEN regexp_full_match(trim(email, ' '), '[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+') THEN trim(email, ' ') END AS email,
    CASE WHEN regexp_full_match(trim(phone, ' '), '(\+?[0-9]{1,3}[\s.-]?)?(\([0-9]{3}\)|[0-9]{3})[\s.-]?[0-9]{3}[\s.-]?[0-9]{4}') THEN trim(phone, ' ') END AS phone,
    CASE WHEN regexp_full_match(replace(signup_date, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(replace(signup_date, '/', '-') AS DATE) END AS signup_date,
    trim(country, ' ') AS country,
    trim(state, ' ') AS state,
    trim(postal_code, ' ') AS postal_code,
    CASE lower(is_active) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active,
    CASE WHEN regexp_full_match(loyalty_points, '\s*[+-]?[0-9]+\s*') THEN CASE WHEN TRY_CAST(loyalty_points AS INTEGER) < 0 THEN 0 ELSE TRY_CAST(loyalty_points AS INTEGER) END END AS loyalty_points
  FROM raw_customers
) c
WHERE customer_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL
  AND phone IS NOT NULL AND signup_date IS NOT NULL AND country IS NOT NULL AND state IS NOT NULL
  AND postal_code IS NOT NULL AND is_active IS NOT NULL AND loyalty_points IS NOT NULL
