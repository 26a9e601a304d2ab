(SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY visit_id) = 1)
