-- Plain inner join of ratings and titles.
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, t.title
FROM ratings r JOIN movie_titles t ON r.movie_id = t.movie_id
