-- The first page of 20 movies, most reviewed first (no review count last), with the total and paging bounds.
WITH ordered AS (
    SELECT row_number() OVER (ORDER BY tomatoes.viewer.numReviews DESC NULLS LAST, _id) AS position,
           _id, title, year, tomatoes.viewer.numReviews AS numReviews
    FROM movies
),
total AS (SELECT count(*) AS n FROM movies)
SELECT position, _id, title, year, numReviews, n AS total, CAST(1 AS BIGINT) AS first_index,
       CAST(least(20, n) AS BIGINT) AS last_index, least(20, n) < n AS has_next
FROM ordered, total WHERE position <= 20
