-- Movies released in 1990 or later.
SELECT _id, title, year FROM movies WHERE year >= 1990
