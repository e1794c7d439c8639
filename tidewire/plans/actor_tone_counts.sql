-- Q3 in the original job's shape: a negative and a positive aggregate, inner-joined on four keys.
WITH enriched AS ({enriched_mentions}),
neg AS (
    SELECT ActionGeo_CountryCode, MentionDocTranslationInfo, Actor1Code, monthmention, count(*) AS nb_articles_negatifs
    FROM enriched WHERE AvgTone < 0
    GROUP BY ActionGeo_CountryCode, MentionDocTranslationInfo, Actor1Code, monthmention
),
pos AS (
    SELECT ActionGeo_CountryCode, MentionDocTranslationInfo, Actor1Code, monthmention, count(*) AS nb_articles_positifs
    FROM enriched WHERE AvgTone > 0
    GROUP BY ActionGeo_CountryCode, MentionDocTranslationInfo, Actor1Code, monthmention
)
SELECT neg.ActionGeo_CountryCode, neg.MentionDocTranslationInfo, neg.Actor1Code, neg.monthmention,
       CAST(nb_articles_negatifs AS BIGINT) AS nb_articles_negatifs, CAST(nb_articles_positifs AS BIGINT) AS nb_articles_positifs
FROM neg JOIN pos
  ON neg.ActionGeo_CountryCode = pos.ActionGeo_CountryCode
 AND neg.MentionDocTranslationInfo = pos.MentionDocTranslationInfo
 AND neg.Actor1Code = pos.Actor1Code
 AND neg.monthmention = pos.monthmention
