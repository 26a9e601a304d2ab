-- Ten titled movies most similar to movie 1 (score > 0.97, more than 50 co-raters).
WITH e AS {{_effective_ratings}},
t AS (SELECT user_id, rating AS rt FROM e WHERE movie_id = 1),
s AS (
  SELECT e.movie_id AS other, sum(e.rating * t.rt) AS xy, sum(t.rt * t.rt) AS tt, sum(e.rating * e.rating) AS oo,
         count(*) AS num_pairs
  FROM e JOIN t USING (user_id) WHERE e.movie_id <> 1 GROUP BY 1),
c AS (
  SELECT other AS similar_movie_id,
         CASE WHEN sqrt(tt) * sqrt(oo) = 0 THEN 0.0 ELSE xy / (sqrt(tt) * sqrt(oo)) END AS score, num_pairs
  FROM s)
SELECT c.similar_movie_id, m.title, c.score, c.num_pairs
FROM c JOIN (SELECT movie_id, min(title) AS title FROM movie_titles GROUP BY movie_id) m ON m.movie_id = c.similar_movie_id
WHERE c.score > 0.97 AND c.num_pairs > 50
ORDER BY c.score DESC, c.num_pairs DESC, c.similar_movie_id LIMIT 10
