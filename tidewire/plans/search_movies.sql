-- First page of 20 movies matching the most frequent cast name over title, cast and directors, best score first.
WITH q AS (
    SELECT name FROM (SELECT unnest("cast") AS name FROM movies) WHERE name IS NOT NULL
    GROUP BY name ORDER BY count(*) DESC, name LIMIT 1
),
terms AS (
    SELECT list_distinct(list_transform(regexp_extract_all((SELECT name FROM q), '[\pL\pN]+'), lambda t: lower(t))) AS t
),
f AS (
    SELECT _id, title,
           list_transform(regexp_extract_all(coalesce(title, ''), '[\pL\pN]+'), lambda t: lower(t)) AS a,
           list_transform(regexp_extract_all(coalesce(array_to_string(list_filter("cast", lambda c: c IS NOT NULL), ' '), ''), '[\pL\pN]+'), lambda t: lower(t)) AS b,
           list_transform(regexp_extract_all(coalesce(array_to_string(list_filter(directors, lambda d: d IS NOT NULL), ' '), ''), '[\pL\pN]+'), lambda t: lower(t)) AS c
    FROM movies
),
m AS (
    SELECT _id, title, a, b, c,
           len(list_filter(a, lambda x: list_contains(t, x))) AS ha,
           len(list_filter(b, lambda x: list_contains(t, x))) AS hb,
           len(list_filter(c, lambda x: list_contains(t, x))) AS hc
    FROM f, terms
),
s AS (
    SELECT _id, title,
           (CASE WHEN len(a) > 0 THEN ha / len(a) ELSE 0 END)
         + (CASE WHEN len(b) > 0 THEN hb / len(b) ELSE 0 END)
         + (CASE WHEN len(c) > 0 THEN hc / len(c) ELSE 0 END) AS score
    FROM m WHERE ha + hb + hc > 0
)
SELECT row_number() OVER (ORDER BY score DESC, _id) AS position, _id, title, CAST(score AS DOUBLE) AS score,
       (SELECT count(*) FROM s) AS total
FROM s
QUALIFY row_number() OVER (ORDER BY score DESC, _id) <= 20
