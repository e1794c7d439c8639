SELECT GlobalEventID AS "EventId",
       min(MentionTimeDate) AS first_mention,
       max(MentionTimeDate) AS last_mention,
       count(*) AS n_mentions,
       count(DISTINCT MentionSourceName) AS n_sources,
       count(DISTINCT CASE WHEN feed = 'eng' THEN 'eng'
                           WHEN contains(MentionDocTranslationInfo, ':')
                           THEN split_part(split_part(MentionDocTranslationInfo, ':', 2), ';', 1) END) AS n_languages,
       avg(MentionDocTone) AS avg_tone
FROM news_mentions
WHERE EventTimeDate >= DATE '2018-01-01'
GROUP BY GlobalEventID
