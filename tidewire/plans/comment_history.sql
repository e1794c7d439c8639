-- All comments of the movie with most comments, newest first (copies once).
WITH c AS (SELECT DISTINCT _id, name, email, movie_id, text, date FROM movie_comments),
top AS (SELECT movie_id FROM c GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 1)
SELECT row_number() OVER (ORDER BY date DESC NULLS LAST, _id) AS position, _id, name, email, text, date
FROM c WHERE movie_id = (SELECT movie_id FROM top)
