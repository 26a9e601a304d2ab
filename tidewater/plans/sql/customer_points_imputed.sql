-- Distinct raw customers; missing points take the mean points, missing first names 'Unknown'.
WITH d AS (SELECT DISTINCT * FROM raw_customers),
p AS (
  SELECT customer_id, first_name,
         CASE WHEN regexp_full_match(loyalty_points, '\s*[+-]?[0-9]+\s*')
              THEN TRY_CAST(regexp_replace(loyalty_points, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pts
  FROM d)
SELECT customer_id, coalesce(first_name, 'Unknown') AS first_name,
       coalesce(pts::DOUBLE, (SELECT avg(pts) FROM p)) AS loyalty_points
FROM p
