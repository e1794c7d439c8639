-- Rows per table and feed copied for load month 201806.
SELECT 'news_events' AS "table", feed, count(*) AS rows FROM news_events WHERE batch_month = 201806 GROUP BY feed
UNION ALL
SELECT 'news_mentions', feed, count(*) FROM news_mentions WHERE batch_month = 201806 GROUP BY feed
