-- Movies whose stored counter or embedded newest comments disagree with the comment table.
WITH latest AS ({latest_comments}),
counts AS (SELECT movie_id, count(DISTINCT _id) AS n FROM movie_comments GROUP BY movie_id),
checked AS (
    SELECT m._id, m.num_comments AS stored_count, CAST(coalesce(c.n, 0) AS BIGINT) AS actual_count,
           coalesce(coalesce(m.comments, []) = l.comments, false) AS embedded_ok
    FROM movies m LEFT JOIN counts c ON c.movie_id = m._id LEFT JOIN latest l ON l._id = m._id
)
SELECT * FROM checked
WHERE stored_count IS NULL OR stored_count <> actual_count OR NOT embedded_ok
