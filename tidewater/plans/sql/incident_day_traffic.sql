-- The ten days with the most error lines, their traffic, and that of a week before.
WITH errors AS (
  SELECT CAST(substr(line, 1, 10) AS DATE) AS incident_date, count(*) AS error_lines
  FROM app_log
  WHERE regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\s+\S')
    AND TRY_CAST(substr(line, 1, 19) AS TIMESTAMP) IS NOT NULL
    AND upper(regexp_extract(line, '^\S+ \S+\s+(\S+)', 1)) IN ('ERROR', 'FATAL')
  GROUP BY 1 ORDER BY error_lines DESC, incident_date LIMIT 10
), traffic AS (
  SELECT CAST(ts AS DATE) AS day, count(*) AS views, count(DISTINCT user_id) AS visitors, count(amount) AS purchases, sum(amount) AS revenue
  FROM {{_distinct_visits}} v GROUP BY 1
)
SELECT incident_date, error_lines, coalesce(t.views, 0) AS views, coalesce(t.visitors, 0) AS visitors,
       coalesce(t.purchases, 0) AS purchases, coalesce(t.revenue, 0) AS revenue,
       coalesce(b.views, 0) AS week_before_views, coalesce(b.revenue, 0) AS week_before_revenue
FROM errors LEFT JOIN traffic t ON t.day = incident_date LEFT JOIN traffic b ON b.day = incident_date - 7
