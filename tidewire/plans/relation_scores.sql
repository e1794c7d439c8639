-- Q5: mean Goldstein score of enriched rows per directed location pair and month.
WITH enriched AS ({enriched_mentions})
SELECT Actor1Geo_CountryCode, Actor2Geo_CountryCode, MonthYear, avg(GoldsteinScale) AS avgGoldsteinScale
FROM enriched
WHERE Actor1Geo_CountryCode IS NOT NULL AND Actor2Geo_CountryCode IS NOT NULL AND MonthYear IS NOT NULL
GROUP BY Actor1Geo_CountryCode, Actor2Geo_CountryCode, MonthYear
