-- Enriched mention rows as the original jobs build them: mentions of events
-- from 2018 on, left-joined to events from 2018 on, both feeds, repeats kept.
WITH m AS (
    SELECT GlobalEventID AS EventId, EventTimeDate, MentionType, MentionTimeDate, MentionSourceName, MentionDocTone,
           CASE WHEN feed = 'eng' THEN 'eng'
                WHEN strpos(MentionDocTranslationInfo, ':') > 0
                THEN split_part(split_part(MentionDocTranslationInfo, ':', 2), ';', 1)
           END AS MentionDocTranslationInfo,
           CAST(day(MentionTimeDate) AS INT) AS daymonthmention, CAST(month(MentionTimeDate) AS INT) AS monthmention,
           CAST(year(MentionTimeDate) AS INT) AS yearmention, CAST(day(EventTimeDate) AS INT) AS daymonthevent,
           CAST(month(EventTimeDate) AS INT) AS monthevent, CAST(year(EventTimeDate) AS INT) AS yearevent
    FROM news_mentions
    WHERE year(EventTimeDate) >= 2018
),
e AS (
    SELECT EventId, Day, MonthYear, Year, EventCode, QuadClass, GoldsteinScale, NumMentions, NumSources, AvgTone,
           DATEADDED, SOURCEURL, Actor1Code, Actor1Name, Actor1CountryCode, Actor2Code, Actor2Name, Actor2CountryCode,
           Actor1Geo_Type, Actor1Geo_CountryCode, Actor1Geo_Lat, Actor1Geo_Long, Actor2Geo_Type, Actor2Geo_CountryCode,
           Actor2Geo_Lat, Actor2Geo_Long, ActionGeo_Type, ActionGeo_CountryCode, ActionGeo_Lat, ActionGeo_Long,
           ActionGeo_FeatureID
    FROM news_events
    WHERE Year >= 2018
)
SELECT m.*, e.* EXCLUDE (EventId)
FROM m LEFT JOIN e ON m.EventId = e.EventId
