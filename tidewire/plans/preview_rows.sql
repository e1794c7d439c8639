-- The first five first-import movies in id order, with their positions.
SELECT row_number() OVER (ORDER BY _id) AS position, *
FROM raw_movies
QUALIFY row_number() OVER (ORDER BY _id) <= 5
