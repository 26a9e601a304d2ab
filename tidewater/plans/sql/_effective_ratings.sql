(SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating
 FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, movie_id)
