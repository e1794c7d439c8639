-- Movies rated G or PG (case matters).
SELECT _id, title, rated FROM movies WHERE rated IN ('G', 'PG')
