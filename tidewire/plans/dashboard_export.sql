-- Q3 counts in the dashboard's shape, with country names; tot_art is the total of negative and positive rows.
SELECT CAST(nb_articles_negatifs AS BIGINT) AS nneg, CAST(nb_articles_positifs AS BIGINT) AS npos, c.FIPS,
       Actor1Code AS acteur, MentionDocTranslationInfo AS langue, monthmention AS mois, c.SHORT_NAME,
       CAST(nb_articles_negatifs + nb_articles_positifs AS BIGINT) AS tot_art
FROM ({actor_tone_counts}) q JOIN countries c ON c.FIPS = q.ActionGeo_CountryCode
WHERE Actor1Code NOT IN ('', 'null') AND MentionDocTranslationInfo <> 'null' AND ActionGeo_CountryCode <> 'null'
