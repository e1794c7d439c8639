-- The number of movies.
SELECT count(*) AS n FROM movies
