{{_curated_customers}}
