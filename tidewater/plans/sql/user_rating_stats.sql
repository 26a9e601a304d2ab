-- Sum, count and mean of the non-null ratings of each user, repeats included.
SELECT user_id, sum(rating) AS total, count(rating) AS num_ratings,
       sum(rating) / nullif(count(rating), 0) AS avg_rating
FROM ratings GROUP BY user_id
