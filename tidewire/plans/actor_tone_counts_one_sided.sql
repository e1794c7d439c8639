-- Q3 keeping one-sided groups: a full outer join of the two aggregates on non-null keys.
WITH enriched AS ({enriched_mentions}),
keyed AS (
    SELECT * FROM enriched
    WHERE Actor1Code IS NOT NULL AND ActionGeo_CountryCode IS NOT NULL
      AND MentionDocTranslationInfo IS NOT NULL AND monthmention IS NOT NULL
)
SELECT ActionGeo_CountryCode, MentionDocTranslationInfo, Actor1Code, monthmention,
       CAST(count(*) FILTER (WHERE AvgTone < 0) AS BIGINT) AS nb_articles_negatifs,
       CAST(count(*) FILTER (WHERE AvgTone > 0) AS BIGINT) AS nb_articles_positifs
FROM keyed
GROUP BY ActionGeo_CountryCode, MentionDocTranslationInfo, Actor1Code, monthmention
HAVING count(*) FILTER (WHERE AvgTone < 0 OR AvgTone > 0) > 0
