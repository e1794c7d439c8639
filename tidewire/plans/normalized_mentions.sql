-- Both mention feeds aligned to 13 columns: event id, dates and their parts, source, tone and language.
SELECT GlobalEventID AS EventId, EventTimeDate, MentionType, MentionTimeDate, MentionSourceName, MentionDocTone,
       CASE WHEN feed = 'eng' THEN 'eng'
            WHEN strpos(MentionDocTranslationInfo, ':') > 0
            THEN split_part(split_part(MentionDocTranslationInfo, ':', 2), ';', 1)
       END AS MentionDocTranslationInfo,
       CAST(day(MentionTimeDate) AS INT) AS daymonthmention, CAST(month(MentionTimeDate) AS INT) AS monthmention,
       CAST(year(MentionTimeDate) AS INT) AS yearmention, CAST(day(EventTimeDate) AS INT) AS daymonthevent,
       CAST(month(EventTimeDate) AS INT) AS monthevent, CAST(year(EventTimeDate) AS INT) AS yearevent
FROM news_mentions
