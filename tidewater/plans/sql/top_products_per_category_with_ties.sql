-- Three highest-priced curated products per category, ties kept.
SELECT category, product_id, price, rank::INTEGER AS rank
FROM (SELECT *, rank() OVER (PARTITION BY category ORDER BY price DESC) AS rank FROM ({{_curated_products}}) p)
WHERE rank <= 3
