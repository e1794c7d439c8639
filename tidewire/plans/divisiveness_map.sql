-- Q4 totals in five equal-width bins between the global minimum and maximum, with country names.
WITH t AS ({divisiveness}),
b AS (SELECT min(totalGoldstein) AS lo, max(totalGoldstein) AS hi FROM t)
SELECT t.ActionGeo_CountryCode, c.SHORT_NAME, t.totalGoldstein,
       CAST(CASE WHEN t.totalGoldstein IS NULL THEN NULL
                 WHEN b.hi = b.lo THEN 0
                 ELSE least(floor(5 * (t.totalGoldstein - b.lo) / (b.hi - b.lo)), 4) END AS INTEGER) AS bin
FROM t, b JOIN countries c ON TRUE
WHERE c.FIPS = t.ActionGeo_CountryCode
