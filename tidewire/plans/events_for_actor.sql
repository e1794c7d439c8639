-- Q2 lookup for the most frequent non-empty actor-1 name, with event descriptions (codes compared as text).
WITH idx AS (
    SELECT DISTINCT EventId, Actor1Name, Actor2Name, EventCode, QuadClass, daymonthevent, SOURCEURL
    FROM ({enriched_mentions})
),
actor AS (
    SELECT Actor1Name AS a FROM news_events WHERE Actor1Name IS NOT NULL AND Actor1Name <> ''
    GROUP BY Actor1Name ORDER BY count(*) DESC, Actor1Name LIMIT 1
)
SELECT idx.*, c.EVENTDESCRIPTION
FROM idx JOIN event_codes c ON c.CAMEOEVENTCODE = idx.EventCode
WHERE idx.Actor1Name = (SELECT a FROM actor) OR idx.Actor2Name = (SELECT a FROM actor)
