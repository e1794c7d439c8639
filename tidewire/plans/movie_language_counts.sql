-- First-import movies per whole language text (null and '' are their own groups).
SELECT language, count(*) AS n FROM raw_movies GROUP BY language
