-- The vertex with the highest degree (ties: smaller id) and its name.
WITH d AS (SELECT src AS vertex_id, count(dst) AS degree FROM {{_hero_edges}} e GROUP BY src),
top AS (SELECT * FROM d ORDER BY degree DESC, vertex_id LIMIT 1)
SELECT top.vertex_id, n.name, top.degree FROM top LEFT JOIN hero_names n USING (vertex_id)
