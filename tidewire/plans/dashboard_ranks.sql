-- Dashboard bars for the busiest (month, language, location) slice: positive ranks 2-8, negative ranks 2-5.
WITH d AS ({dashboard_rows}),
slice AS (
    SELECT monthmention AS m, MentionDocTranslationInfo AS l, ActionGeo_CountryCode AS c FROM d
    GROUP BY monthmention, MentionDocTranslationInfo, ActionGeo_CountryCode
    ORDER BY count(*) DESC, monthmention, MentionDocTranslationInfo, ActionGeo_CountryCode LIMIT 1
),
t AS (
    SELECT Actor1Code, sum(nb_articles_positifs) AS pos, sum(nb_articles_negatifs) AS neg
    FROM d, slice WHERE monthmention = m AND MentionDocTranslationInfo = l AND ActionGeo_CountryCode = c
    GROUP BY Actor1Code
),
r AS (
    SELECT 'positive' AS polarity, row_number() OVER (ORDER BY pos DESC, Actor1Code) AS rank, Actor1Code, pos AS total FROM t
    UNION ALL
    SELECT 'negative', row_number() OVER (ORDER BY neg DESC, Actor1Code), Actor1Code, neg FROM t
)
SELECT polarity, CAST(rank AS INTEGER) AS rank, Actor1Code, CAST(total AS BIGINT) AS total FROM r
WHERE (polarity = 'positive' AND rank BETWEEN 2 AND 8) OR (polarity = 'negative' AND rank BETWEEN 2 AND 5)
