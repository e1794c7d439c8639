-- Movies whose cast includes the most frequent cast name.
WITH names AS (SELECT unnest("cast") AS name FROM movies),
top AS (SELECT name FROM names WHERE name IS NOT NULL GROUP BY name ORDER BY count(*) DESC, name LIMIT 1)
SELECT _id, title FROM movies WHERE coalesce(list_contains("cast", (SELECT name FROM top)), false)
