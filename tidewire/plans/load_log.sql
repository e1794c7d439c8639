WITH months AS (SELECT batch_month FROM news_events UNION SELECT batch_month FROM news_mentions)
SELECT b.batch_month,
       (SELECT count(*) FROM news_events e WHERE e.batch_month <= b.batch_month) AS stored_events,
       (SELECT count(*) FROM news_mentions m WHERE m.batch_month <= b.batch_month) AS stored_mentions,
       (SELECT count(*) FROM news_mentions m JOIN (SELECT EventId, min(batch_month) AS first FROM news_events GROUP BY 1) e
          ON e.EventId = m.GlobalEventID
        WHERE greatest(m.batch_month, e.first) <= b.batch_month) AS matched_mentions,
       (SELECT sum(e.NumMentions)::BIGINT FROM news_mentions m JOIN news_events e ON e.EventId = m.GlobalEventID
        WHERE m.EventTimeDate >= DATE '2018-01-01' AND e.Year >= 2018
          AND greatest(m.batch_month, e.batch_month) <= b.batch_month) AS nb_articles
FROM months b
