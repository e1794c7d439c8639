WITH mentions AS (
  SELECT GlobalEventID AS EventId, month(MentionTimeDate) AS monthmention,
         CASE WHEN feed = 'eng' THEN 'eng' WHEN contains(MentionDocTranslationInfo, ':')
              THEN split_part(split_part(MentionDocTranslationInfo, ':', 2), ';', 1) END AS language
  FROM news_mentions WHERE EventTimeDate >= DATE '2018-01-01'
),
rows AS (SELECT * FROM mentions JOIN (SELECT * FROM news_events WHERE Year >= 2018) e USING (EventId)),
volume AS (SELECT ActionGeo_CountryCode AS FIPS, sum(NumMentions)::BIGINT AS nb_articles FROM rows GROUP BY 1),
tone AS (
  SELECT ActionGeo_CountryCode AS FIPS, Actor1Code, monthmention, language,
         count(*) FILTER (WHERE AvgTone > 0) AS p, count(*) FILTER (WHERE AvgTone < 0) AS n
  FROM rows GROUP BY ALL HAVING p > 0 AND n > 0
),
actors AS (
  SELECT FIPS, Actor1Code, sum(p) AS p, sum(n) AS n FROM tone
  WHERE Actor1Code NOT IN ('', 'null') AND language <> 'null' GROUP BY ALL
)
SELECT c.FIPS, c.SHORT_NAME, v.nb_articles,
       (SELECT totalGoldstein FROM ({divisiveness}) WHERE ActionGeo_CountryCode = c.FIPS) AS totalGoldstein,
       (SELECT Actor1Code FROM actors a WHERE a.FIPS = c.FIPS ORDER BY p DESC, Actor1Code LIMIT 1) AS top_positive_actor,
       (SELECT Actor1Code FROM actors a WHERE a.FIPS = c.FIPS ORDER BY n DESC, Actor1Code LIMIT 1) AS top_negative_actor,
       r.avgGoldsteinScale AS lowest_relation, r.Actor2Geo_CountryCode AS lowest_partner
FROM (SELECT DISTINCT FIPS, SHORT_NAME FROM countries) c LEFT JOIN volume v USING (FIPS)
LEFT JOIN (
  SELECT * FROM ({relation_scores})
  WHERE avgGoldsteinScale IS NOT NULL AND Actor1Geo_CountryCode <> Actor2Geo_CountryCode
    AND Actor2Geo_CountryCode IN (SELECT FIPS FROM countries)
  QUALIFY row_number() OVER (PARTITION BY Actor1Geo_CountryCode ORDER BY avgGoldsteinScale, Actor2Geo_CountryCode) = 1
) r ON r.Actor1Geo_CountryCode = c.FIPS
