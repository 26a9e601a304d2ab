{{_curated_orders}}
