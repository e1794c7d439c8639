-- Display fields: runtime in hours and minutes, joined cast, rating label, poster with default, grouped vote count.
SELECT _id,
       CAST(runtime // 60 AS INTEGER) AS runtime_hours,
       CAST(runtime % 60 AS INTEGER) AS runtime_minutes,
       array_to_string(list_filter("cast", lambda c: c IS NOT NULL), ', ') AS cast_text,
       CASE WHEN rated IS NULL OR rated = '' THEN 'No rating found.' ELSE rated END AS rated_text,
       CASE WHEN poster IS NOT NULL AND poster <> '' THEN poster ELSE 'https://img.example.net/p/no-poster.png' END AS poster_url,
       CASE WHEN regexp_full_match(imdb.votes, '[0-9]+') THEN format('{:,}', TRY_CAST(imdb.votes AS HUGEINT)) END AS votes_text
FROM movies
