-- count, mean, sample stddev, min, exact quartiles and max of curated order figures.
WITH o AS (SELECT quantity::DOUBLE AS q, unit_price::DOUBLE AS u, total_amount::DOUBLE AS t FROM ({{_curated_orders}}) x)
SELECT 'count' AS summary, count(q)::DOUBLE AS quantity, count(u)::DOUBLE AS unit_price, count(t)::DOUBLE AS total_amount FROM o
UNION ALL SELECT 'mean', avg(q), avg(u), avg(t) FROM o
UNION ALL SELECT 'stddev', stddev_samp(q), stddev_samp(u), stddev_samp(t) FROM o
UNION ALL SELECT 'min', min(q), min(u), min(t) FROM o
UNION ALL SELECT '25%', quantile_cont(q, 0.25), quantile_cont(u, 0.25), quantile_cont(t, 0.25) FROM o
UNION ALL SELECT '50%', quantile_cont(q, 0.5), quantile_cont(u, 0.5), quantile_cont(t, 0.5) FROM o
UNION ALL SELECT '75%', quantile_cont(q, 0.75), quantile_cont(u, 0.75), quantile_cont(t, 0.75) FROM o
UNION ALL SELECT 'max', max(q), max(u), max(t) FROM o
