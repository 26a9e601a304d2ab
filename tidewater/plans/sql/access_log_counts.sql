-- Requests per address, per endpoint and per status as one long table.
SELECT 'ip' AS report, t[1] AS value, count(*) AS requests FROM {{_access_fields}} a GROUP BY 2
UNION ALL
SELECT 'endpoint', t[7], count(*) FROM {{_access_fields}} b GROUP BY 2
UNION ALL
SELECT 'status', t[9], count(*) FROM {{_access_fields}} c GROUP BY 2
