-- Ratings rows per movie (every row counted) with the smallest title, 'Unknown' when untitled.
SELECT r.movie_id, count(*) AS rating_count, coalesce(min(t.title), 'Unknown') AS title
FROM ratings r
LEFT JOIN (SELECT movie_id, min(title) AS title FROM movie_titles GROUP BY movie_id) t USING (movie_id)
GROUP BY r.movie_id
