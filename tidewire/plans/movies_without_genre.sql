-- Movies not tagged Comedy; movies without genres count as not tagged.
SELECT _id, title FROM movies WHERE NOT coalesce(list_contains(genres, 'Comedy'), false)
