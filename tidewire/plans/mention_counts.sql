-- Q1 as posed: mention rows and distinct events per mention date, location and language.
WITH m AS (
    SELECT GlobalEventID, MentionTimeDate,
           CASE WHEN feed = 'eng' THEN 'eng'
                WHEN strpos(MentionDocTranslationInfo, ':') > 0
                THEN split_part(split_part(MentionDocTranslationInfo, ':', 2), ';', 1)
           END AS lang
    FROM news_mentions
    WHERE year(EventTimeDate) >= 2018
),
loc AS (
    SELECT EventId, min(ActionGeo_CountryCode) AS ActionGeo_CountryCode
    FROM news_events WHERE Year >= 2018 GROUP BY EventId
)
SELECT m.MentionTimeDate AS mention_date, loc.ActionGeo_CountryCode, m.lang AS MentionDocTranslationInfo,
       CAST(count(*) AS BIGINT) AS n_mentions, CAST(count(DISTINCT m.GlobalEventID) AS BIGINT) AS n_events
FROM m LEFT JOIN loc ON m.GlobalEventID = loc.EventId
GROUP BY 1, 2, 3
