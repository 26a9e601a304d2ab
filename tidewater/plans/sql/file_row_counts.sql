-- Raw rows per arrived file of each retail feed, with the file's date.
SELECT feed, source_file,
       TRY_CAST(regexp_extract(source_file, '_([^_]*)\.csv$', 1) AS DATE) AS file_date, count(*) AS rows
FROM (SELECT 'customers' AS feed, source_file FROM raw_customers
      UNION ALL SELECT 'orders', source_file FROM raw_orders
      UNION ALL SELECT 'products', source_file FROM raw_products)
GROUP BY feed, source_file
