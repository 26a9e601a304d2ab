-- Named vertices at the smallest degree.
WITH d AS (SELECT src AS vertex_id, count(dst) AS degree FROM {{_hero_edges}} e GROUP BY src)
SELECT d.vertex_id, d.degree, n.name FROM d JOIN hero_names n USING (vertex_id)
WHERE d.degree = (SELECT min(degree) FROM d)
