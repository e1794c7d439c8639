-- Every movie with the array of its ten newest comments (one per comment id), newest first, ties by id.
WITH c AS (SELECT DISTINCT _id, name, email, movie_id, text, date FROM movie_comments),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY date DESC NULLS LAST, _id) AS rn FROM c)
SELECT m._id,
       coalesce(
           list({'_id': r._id, 'name': r.name, 'email': r.email, 'movie_id': r.movie_id, 'text': r.text, 'date': r.date}
                ORDER BY r.rn) FILTER (WHERE r._id IS NOT NULL),
           []
       ) AS comments
FROM movies m LEFT JOIN r ON r.movie_id = m._id AND r.rn <= 10
GROUP BY m._id
