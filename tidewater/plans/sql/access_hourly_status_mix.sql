-- Requests, server errors and crawler requests per UTC hour of the well-formed lines.
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE contains(lower(agent), 'bot')) AS crawler_requests,
       (count(*) FILTER (WHERE status BETWEEN 500 AND 599)) / count(*) AS error_share
FROM {{_access_parsed}} p GROUP BY 1
