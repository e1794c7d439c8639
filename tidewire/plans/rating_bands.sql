-- Valid ratings per source on a 0-100 scale with a colour band.
WITH r AS (
    SELECT _id, 'Metacritic' AS source, CAST(metacritic AS DOUBLE) AS rating_100, CAST(NULL AS BIGINT) AS votes
    FROM movies WHERE metacritic IS NOT NULL AND metacritic <> 0
    UNION ALL
    SELECT _id, 'IMDB', TRY_CAST(imdb.rating AS DOUBLE) * 10, CAST(trunc(TRY_CAST(imdb.votes AS DOUBLE)) AS BIGINT)
    FROM movies
    WHERE regexp_full_match(imdb.rating, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND regexp_full_match(imdb.votes, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND TRY_CAST(imdb.rating AS DOUBLE) <> 0 AND TRY_CAST(imdb.votes AS DOUBLE) <> 0
    UNION ALL
    SELECT _id, 'Rotten Tomatoes', tomatoes.viewer.rating * 20, CAST(tomatoes.viewer.numReviews AS BIGINT)
    FROM movies
    WHERE tomatoes.viewer.rating IS NOT NULL AND tomatoes.viewer.rating <> 0
      AND tomatoes.viewer.numReviews IS NOT NULL AND tomatoes.viewer.numReviews <> 0
)
SELECT _id, source, rating_100, votes,
       CASE WHEN rating_100 >= 80 THEN 'success' WHEN rating_100 >= 60 THEN 'info' ELSE 'danger' END AS band
FROM r
