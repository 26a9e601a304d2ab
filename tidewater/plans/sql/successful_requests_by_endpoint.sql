-- Status-200 requests per endpoint.
SELECT t[7] AS endpoint, count(*) AS requests FROM {{_access_fields}} f WHERE t[9] = '200' GROUP BY 1
