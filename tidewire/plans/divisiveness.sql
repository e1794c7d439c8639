-- Q4: average Goldstein score per (event, location) over enriched rows, summed per location.
WITH enriched AS ({enriched_mentions}),
per_event AS (
    SELECT EventId, ActionGeo_CountryCode, avg(GoldsteinScale) AS g
    FROM enriched
    GROUP BY EventId, ActionGeo_CountryCode
)
SELECT ActionGeo_CountryCode, sum(g) AS totalGoldstein
FROM per_event
WHERE ActionGeo_CountryCode IS NOT NULL AND ActionGeo_CountryCode <> 'null'
GROUP BY ActionGeo_CountryCode
