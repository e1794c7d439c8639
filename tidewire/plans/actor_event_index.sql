-- Q2: distinct indexed events over the enriched rows.
WITH enriched AS ({enriched_mentions})
SELECT DISTINCT EventId, Actor1Name, Actor2Name, EventCode, QuadClass, daymonthevent, SOURCEURL
FROM enriched
