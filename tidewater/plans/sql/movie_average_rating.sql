-- Mean effective rating and number of raters per movie.
SELECT movie_id, avg(rating) AS avg_rating, count(*) AS num_ratings
FROM {{_effective_ratings}} e
GROUP BY movie_id
