SELECT c.movie_id, m.title,
       row_number() OVER (PARTITION BY c.movie_id ORDER BY c.date DESC, c._id) AS position,
       c._id, c.name, strftime(c.date, '%A, %m/%d/%y') AS date_text, c.text
FROM (SELECT DISTINCT * FROM movie_comments) c JOIN movies m ON m._id = c.movie_id
