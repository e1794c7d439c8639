-- Monthly positive and negative totals for the actor with the most Q3 rows.
WITH q AS ({actor_tone_counts}),
actor AS (SELECT Actor1Code AS a FROM q GROUP BY Actor1Code ORDER BY count(*) DESC, Actor1Code LIMIT 1)
SELECT monthmention, CAST(sum(nb_articles_positifs) AS BIGINT) AS nb_positive,
       CAST(sum(nb_articles_negatifs) AS BIGINT) AS nb_negative
FROM ({dashboard_rows}) d
WHERE Actor1Code = (SELECT a FROM actor)
GROUP BY monthmention
