-- Mentions of events from 2018 on, joined to the events loaded in the same month.
WITH m AS (
    SELECT batch_month, GlobalEventID AS EventId, EventTimeDate, MentionType, MentionTimeDate, MentionSourceName, MentionDocTone,
           CASE WHEN feed = 'eng' THEN 'eng'
                WHEN strpos(MentionDocTranslationInfo, ':') > 0
                THEN split_part(split_part(MentionDocTranslationInfo, ':', 2), ';', 1)
           END AS MentionDocTranslationInfo,
           CAST(day(MentionTimeDate) AS INT) AS daymonthmention, CAST(month(MentionTimeDate) AS INT) AS monthmention,
           CAST(year(MentionTimeDate) AS INT) AS yearmention, CAST(day(EventTimeDate) AS INT) AS daymonthevent,
           CAST(month(EventTimeDate) AS INT) AS monthevent, CAST(year(EventTimeDate) AS INT) AS yearevent
    FROM news_mentions
    WHERE year(EventTimeDate) >= 2018
)
SELECT m.*, e.* EXCLUDE (EventId, batch_month, feed)
FROM m LEFT JOIN (SELECT * FROM news_events WHERE Year >= 2018) e ON m.EventId = e.EventId AND m.batch_month = e.batch_month
