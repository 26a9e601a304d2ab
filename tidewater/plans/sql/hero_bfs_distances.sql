-- Fewest hops from vertex 1 to every vertex reachable within ten levels.
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM {{_hero_edges}} x WHERE dst IS NOT NULL),
reach(vertex_id, d) AS (
  SELECT 1::BIGINT, 0
  UNION
  SELECT e.dst, reach.d + 1 FROM reach JOIN e ON e.src = reach.vertex_id WHERE reach.d < 10)
SELECT vertex_id, min(d)::INTEGER AS distance FROM reach GROUP BY vertex_id
