-- Curated prices with 10% off, rounded half up to cents.
SELECT product_id, price, round(price * 0.9, 2)::DECIMAL(10,2) AS discounted_price FROM ({{_curated_products}}) p
