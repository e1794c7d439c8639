-- Daily Q1 volume for English and the most frequent action location, with its country name; impossible dates dropped.
WITH v AS ({article_volume}),
loc AS (
    SELECT ActionGeo_CountryCode AS c FROM news_events WHERE ActionGeo_CountryCode IS NOT NULL
    GROUP BY ActionGeo_CountryCode ORDER BY count(*) DESC, ActionGeo_CountryCode LIMIT 1
),
dated AS (
    SELECT try_cast(printf('%04d-%02d-%02d', yearmention, monthmention, daymonthevent) AS DATE) AS date,
           ActionGeo_CountryCode, nb_articles
    FROM v
    WHERE MentionDocTranslationInfo = 'eng' AND ActionGeo_CountryCode = (SELECT c FROM loc)
      AND ActionGeo_CountryCode <> 'null'
)
SELECT dated.date, c.SHORT_NAME, dated.nb_articles
FROM dated JOIN countries c ON c.FIPS = dated.ActionGeo_CountryCode
WHERE dated.date IS NOT NULL
