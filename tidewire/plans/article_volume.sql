-- Q1 as the original job defines it: NumMentions summed once per enriched row.
WITH enriched AS ({enriched_mentions})
SELECT yearmention, monthmention, daymonthevent, ActionGeo_CountryCode, MentionDocTranslationInfo,
       CAST(sum(NumMentions) AS BIGINT) AS nb_articles
FROM enriched
GROUP BY yearmention, monthmention, daymonthevent, ActionGeo_CountryCode, MentionDocTranslationInfo
