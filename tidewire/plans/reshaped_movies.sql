-- First-import movies in the catalogue shape: lists split on ', ', renamed fields, update time without fraction.
SELECT _id, title, year, plot, fullplot AS fullPlot, rating AS rated,
       string_split(director, ', ') AS directors, string_split(writer, ', ') AS writers,
       string_split("cast", ', ') AS actors, string_split(genre, ', ') AS genres,
       string_split(language, ', ') AS languages, string_split(country, ', ') AS countries,
       split_part(lastupdated, '.', 1) AS lastupdated
FROM raw_movies
