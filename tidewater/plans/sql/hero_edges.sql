-- Directed edges of the adjacency lines; a line without neighbours gives (src, NULL).
SELECT src, dst FROM {{_hero_edges}} e
