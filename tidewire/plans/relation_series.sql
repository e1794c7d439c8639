-- Twelve monthly 2018 scores between the two most frequent non-empty actor-1 locations, both directions.
WITH s AS ({relation_scores}),
top AS (
    SELECT Actor1Geo_CountryCode AS c, row_number() OVER (ORDER BY count(*) DESC, Actor1Geo_CountryCode) AS r
    FROM news_events WHERE Actor1Geo_CountryCode IS NOT NULL AND Actor1Geo_CountryCode <> ''
    GROUP BY Actor1Geo_CountryCode
),
a AS (SELECT c FROM top WHERE r = 1),
b AS (SELECT c FROM top WHERE r = 2),
m AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13))
SELECT m.month,
       (SELECT avgGoldsteinScale FROM s WHERE Actor1Geo_CountryCode = (SELECT c FROM a)
          AND Actor2Geo_CountryCode = (SELECT c FROM b) AND MonthYear = 201800 + m.month) AS score_ab,
       (SELECT avgGoldsteinScale FROM s WHERE Actor1Geo_CountryCode = (SELECT c FROM b)
          AND Actor2Geo_CountryCode = (SELECT c FROM a) AND MonthYear = 201800 + m.month) AS score_ba
FROM m
