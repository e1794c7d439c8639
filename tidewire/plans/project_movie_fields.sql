-- Movie ids with title and year only.
SELECT _id, title, year FROM movies
