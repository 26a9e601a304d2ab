-- Cosine similarity and co-rater count of every co-rated movie pair.
WITH e AS {{_effective_ratings}},
s AS (
  SELECT a.movie_id AS movie1, b.movie_id AS movie2,
         sum(a.rating * b.rating) AS xy, sum(a.rating * a.rating) AS xx,
         sum(b.rating * b.rating) AS yy, count(*) AS num_pairs
  FROM e a JOIN e b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
  GROUP BY 1, 2)
SELECT movie1, movie2,
       CASE WHEN sqrt(xx) * sqrt(yy) = 0 THEN 0.0 ELSE xy / (sqrt(xx) * sqrt(yy)) END AS score,
       num_pairs
FROM s
