-- Shortest path length from vertex 1 to vertex 2 (at most ten) and the edge occurrences reaching 2 from the level before.
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM {{_hero_edges}} x WHERE dst IS NOT NULL),
reach(vertex_id, d) AS (
  SELECT 1::BIGINT, 0
  UNION
  SELECT e.dst, reach.d + 1 FROM reach JOIN e ON e.src = reach.vertex_id WHERE reach.d < 10),
dist AS (SELECT vertex_id, min(d) AS d FROM reach GROUP BY vertex_id),
lvl AS (SELECT (SELECT d FROM dist WHERE vertex_id = 2) AS level)
SELECT 1::BIGINT AS source, 2::BIGINT AS target, level::INTEGER AS level,
       CASE WHEN level IS NULL THEN NULL ELSE
         (SELECT count(*) FROM {{_hero_edges}} y JOIN dist ON y.src = dist.vertex_id
          WHERE y.dst = 2 AND dist.d = lvl.level - 1) END AS hits
FROM lvl
