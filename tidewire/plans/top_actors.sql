-- The ten actors with most positive and most negative rows for English in January.
WITH d AS ({dashboard_rows}),
t AS (
    SELECT Actor1Code, sum(nb_articles_positifs) AS pos, sum(nb_articles_negatifs) AS neg
    FROM d WHERE MentionDocTranslationInfo = 'eng' AND monthmention = 1 GROUP BY Actor1Code
),
r AS (
    SELECT 'positive' AS polarity, row_number() OVER (ORDER BY pos DESC, Actor1Code) AS rank, Actor1Code, pos AS total FROM t
    UNION ALL
    SELECT 'negative', row_number() OVER (ORDER BY neg DESC, Actor1Code), Actor1Code, neg FROM t
)
SELECT polarity, CAST(rank AS INTEGER) AS rank, Actor1Code, CAST(total AS BIGINT) AS total FROM r WHERE rank <= 10
