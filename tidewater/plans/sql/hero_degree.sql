-- Neighbour entries per vertex over all of its lines.
SELECT src AS vertex_id, count(dst) AS degree FROM {{_hero_edges}} e GROUP BY src
