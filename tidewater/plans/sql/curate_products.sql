{{_curated_products}}
