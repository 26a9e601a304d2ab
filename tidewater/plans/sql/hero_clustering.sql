-- Linked pairs among each vertex's neighbours, links read without direction.
WITH e AS (SELECT src, dst FROM {{_hero_edges}} x),
links AS (SELECT src AS a, dst AS b FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst),
degrees AS (SELECT a AS vertex_id, count(*) AS neighbours FROM links GROUP BY a),
closed AS (
  SELECT x.a AS vertex_id, count(*) AS triangles
  FROM links x JOIN links y ON x.a = y.a AND x.b < y.b JOIN links z ON z.a = x.b AND z.b = y.b
  GROUP BY x.a
)
SELECT vertex_id, coalesce(neighbours, 0) AS neighbours, coalesce(triangles, 0) AS triangles,
       CASE WHEN neighbours > 1 THEN coalesce(triangles, 0) / (neighbours * (neighbours - 1) / 2) ELSE 0.0 END::DOUBLE AS clustering
FROM (SELECT src AS vertex_id FROM e UNION SELECT dst FROM e WHERE dst IS NOT NULL) v
LEFT JOIN degrees USING (vertex_id) LEFT JOIN closed USING (vertex_id)
