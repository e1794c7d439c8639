-- Every distinct non-null genre of any movie.
SELECT DISTINCT genre FROM (SELECT unnest(genres) AS genre FROM movies) WHERE genre IS NOT NULL
