-- The movie whose embedded comments include the smallest embedded comment id.
WITH ids AS (SELECT unnest(comments)._id AS id FROM movies),
pick AS (SELECT min(id) AS id FROM ids WHERE id IS NOT NULL)
SELECT _id, title FROM movies, pick
WHERE list_contains(list_transform(coalesce(comments, []), lambda x: x._id), pick.id)
