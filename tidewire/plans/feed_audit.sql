WITH shared AS (SELECT EventId FROM news_events GROUP BY EventId HAVING count(*) > 1),
events AS (
  SELECT feed, batch_month, count(*) AS event_rows, count(s.EventId) AS shared_events
  FROM news_events e LEFT JOIN shared s USING (EventId)
  GROUP BY ALL
),
mentions AS (
  SELECT feed, batch_month, count(*) AS mention_rows,
         count(*) FILTER (WHERE GlobalEventID NOT IN (SELECT EventId FROM news_events)) AS orphan_mentions
  FROM news_mentions GROUP BY ALL
),
single AS (SELECT feed, batch_month, count(*) AS n FROM (SELECT DISTINCT * FROM news_mentions) GROUP BY ALL)
SELECT feed, batch_month,
       coalesce(event_rows, 0) AS event_rows, coalesce(shared_events, 0) AS shared_events,
       coalesce(mention_rows, 0) AS mention_rows, coalesce(mention_rows - n, 0) AS repeated_mentions,
       coalesce(orphan_mentions, 0) AS orphan_mentions
FROM events FULL JOIN mentions USING (feed, batch_month) LEFT JOIN single USING (feed, batch_month)
