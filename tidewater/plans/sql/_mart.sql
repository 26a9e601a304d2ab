(WITH c AS (
   SELECT DISTINCT
          CASE WHEN regexp_full_match(customer_id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(customer_id) AS BIGINT) END AS customer_id,
          CASE WHEN trim(state) IS NULL OR trim(state) = '' THEN 'Unknown' ELSE trim(state) END AS state,
          CASE WHEN trim(country) IS NULL OR trim(country) = '' THEN 'Unknown' ELSE trim(country) END AS country
   FROM raw_customers),
 o AS (
   SELECT DISTINCT order_id,
          CASE WHEN regexp_full_match(customer_id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(customer_id) AS BIGINT) END AS customer_id,
          coalesce(TRY_CAST(replace(total_amount, '$', '') AS DECIMAL(12,2)), 0::DECIMAL(12,2)) AS amount
   FROM raw_orders)
 SELECT o.order_id, o.customer_id, c.state, c.country, o.amount
 FROM o JOIN c ON o.customer_id = c.customer_id
 WHERE c.customer_id IS NOT NULL)
