-- Prices and costs read through currency marks, thousands separators and decimal commas.
WITH t AS (
  SELECT product_id, price AS price_text, cost AS cost_text,
         regexp_replace(regexp_replace(price, '^\s+|\s+$', '', 'g'), '^(\$|USD)\s*', '') AS p,
         regexp_replace(regexp_replace(cost, '^\s+|\s+$', '', 'g'), '^(\$|USD)\s*', '') AS c
  FROM raw_products),
n AS (
  SELECT *,
    CASE WHEN contains(p, ',') AND NOT contains(p, '.') THEN replace(p, ',', '.')
         WHEN contains(p, ',') THEN replace(p, ',', '') ELSE p END AS pn,
    CASE WHEN contains(c, ',') AND NOT contains(c, '.') THEN replace(c, ',', '.')
         WHEN contains(c, ',') THEN replace(c, ',', '') ELSE c END AS cn
  FROM t)
SELECT product_id, price_text,
       CASE WHEN regexp_full_match(pn, '-?[0-9]+(\.[0-9]*)?|-?\.[0-9]+')
            THEN round(pn::DECIMAL(38,10), 2)::DECIMAL(12,2) END AS price,
       cost_text,
       CASE WHEN regexp_full_match(cn, '-?[0-9]+(\.[0-9]*)?|-?\.[0-9]+')
            THEN round(cn::DECIMAL(38,10), 2)::DECIMAL(12,2) END AS cost
FROM n
