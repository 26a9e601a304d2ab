-- Rows per rating value, NULL as its own value.
SELECT rating, count(*) AS rows FROM ratings GROUP BY rating
