-- Every movie that each saved search finds, best first: terms, quoted phrases and excluded words over title, cast and directors.
WITH segments AS (
    SELECT search_id, genre, unnest(string_split(query, '"')) AS segment, generate_subscripts(string_split(query, '"'), 1) AS n
    FROM saved_searches
),
words AS (
    SELECT search_id, unnest(regexp_split_to_array(segment, '\s+')) AS word, 'plain' AS kind FROM segments WHERE n % 2 = 1
    UNION ALL
    SELECT search_id, segment, 'phrase' FROM segments WHERE n % 2 = 0
),
tokens AS (
    SELECT search_id, CASE WHEN kind = 'plain' AND word LIKE '-%' THEN 'excluded' ELSE kind END AS kind,
           list_transform(regexp_extract_all(word, '[\pL\pN]+'), lambda t: lower(t)) AS t
    FROM words
),
q AS (
    SELECT s.search_id, s.genre,
           list_distinct(flatten(list(t) FILTER (kind <> 'excluded'))) AS terms,
           flatten(list(t) FILTER (kind = 'excluded')) AS excluded,
           list(' ' || array_to_string(t, ' ') || ' ') FILTER (kind = 'phrase' AND len(t) > 0) AS phrases
    FROM saved_searches s JOIN tokens USING (search_id) GROUP BY ALL
),
fields AS (
    SELECT _id, title, genres, [title] || coalesce("cast", []) || coalesce(directors, []) AS names,
           [coalesce(title, ''), coalesce(array_to_string(list_filter("cast", lambda c: c IS NOT NULL), ' '), ''),
            coalesce(array_to_string(list_filter(directors, lambda c: c IS NOT NULL), ' '), '')] AS texts
    FROM movies
),
m AS (
    SELECT _id, title, genres,
           list_transform(texts, lambda x: list_transform(regexp_extract_all(x, '[\pL\pN]+'), lambda t: lower(t))) AS f,
           list_transform(names, lambda x: ' ' || array_to_string(list_transform(regexp_extract_all(x, '[\pL\pN]+'), lambda t: lower(t)), ' ') || ' ') AS spelled
    FROM fields
),
hits AS (
    SELECT search_id, _id, title,
           list_sum(list_transform(f, lambda x: CASE WHEN len(x) > 0 THEN len(list_filter(x, lambda t: list_contains(terms, t))) / len(x) ELSE 0 END)) AS score
    FROM q JOIN m ON list_has_any(flatten(f), terms)
    WHERE (genre IS NULL OR list_contains(genres, genre))
      AND NOT coalesce(list_has_any(flatten(f), excluded), FALSE)
      AND len(list_filter(coalesce(phrases, []), lambda p: len(list_filter(spelled, lambda s: contains(s, p))) = 0)) = 0
)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, _id) AS position, _id, title, score
FROM hits
