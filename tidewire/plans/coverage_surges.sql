-- Articles per location and day, beside the daily average of the 28 days before.
WITH a AS (SELECT DISTINCT * FROM news_mentions),
e AS (
    SELECT DISTINCT EventId, ActionGeo_CountryCode FROM news_events
    WHERE ActionGeo_CountryCode IS NOT NULL AND ActionGeo_CountryCode NOT IN ('', 'null')
),
d AS (
    SELECT ActionGeo_CountryCode, MentionTimeDate, count(*) AS articles
    FROM a JOIN e ON a.GlobalEventID = e.EventId GROUP BY ALL
),
past AS (
    SELECT x.ActionGeo_CountryCode, x.MentionTimeDate, x.articles, coalesce(sum(y.articles), 0) AS before
    FROM d x LEFT JOIN d y ON x.ActionGeo_CountryCode = y.ActionGeo_CountryCode
         AND y.MentionTimeDate < x.MentionTimeDate AND y.MentionTimeDate >= x.MentionTimeDate - INTERVAL 28 DAY
    GROUP BY ALL
),
u AS (
    SELECT ActionGeo_CountryCode, MentionTimeDate, articles,
           CASE WHEN MentionTimeDate >= (SELECT min(MentionTimeDate) FROM news_mentions) + INTERVAL 28 DAY THEN before / 28 END AS usual
    FROM past
)
SELECT *, CASE WHEN usual > 0 THEN articles / usual END AS surge FROM u
