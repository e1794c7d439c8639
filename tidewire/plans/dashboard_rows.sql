-- Q3 rows the dashboard uses: a real actor, a known language and a listed location.
SELECT * FROM ({actor_tone_counts}) q
WHERE Actor1Code NOT IN ('', 'null') AND MentionDocTranslationInfo <> 'null' AND ActionGeo_CountryCode <> 'null'
  AND ActionGeo_CountryCode IN (SELECT FIPS FROM countries)
