-- Curated products with stock below 1.
SELECT * FROM ({{_curated_products}}) p WHERE stock_quantity < 1
