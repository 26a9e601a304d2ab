-- Lines per level token (token 2 of the trimmed, whitespace-split line).
SELECT t[3] AS level, count(*) AS lines FROM {{_app_tokens}} a GROUP BY 1
