-- Nearest vocabulary entry (edit distance at most 2, ties to the earlier entry) per distinct raw category.
WITH v(entry, pos) AS (VALUES ('Electronics', 0), ('Furniture', 1), ('Office Supplies', 2), ('Home & Kitchen', 3),
                              ('Toys', 4), ('Sports', 5), ('Books', 6)),
d AS (SELECT DISTINCT category AS raw_category FROM raw_products WHERE category IS NOT NULL),
s AS (SELECT raw_category, entry, pos,
             levenshtein(lower(regexp_replace(raw_category, '^\s+|\s+$', '', 'g')), lower(entry)) AS dist
      FROM d, v)
SELECT raw_category, CASE WHEN dist <= 2 THEN entry END AS category, dist::INTEGER AS distance
FROM s QUALIFY row_number() OVER (PARTITION BY raw_category ORDER BY dist, pos) = 1
