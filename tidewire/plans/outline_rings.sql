-- Each country's first outer outline ring (Polygon: coordinates[0]; MultiPolygon: coordinates[0][0]) by location code.
WITH f AS (
    SELECT json_extract_string(feature, '$.properties.name') AS name,
           json_extract_string(feature, '$.geometry.type') AS geometry_type,
           CASE json_extract_string(feature, '$.geometry.type')
               WHEN 'Polygon' THEN CAST(json_extract(feature, '$.geometry.coordinates[0]') AS DOUBLE[][])
               WHEN 'MultiPolygon' THEN CAST(json_extract(feature, '$.geometry.coordinates[0][0]') AS DOUBLE[][])
           END AS ring
    FROM country_outlines
)
SELECT c.FIPS, c.SHORT_NAME, f.geometry_type,
       list_transform(f.ring, lambda p: p[1]) AS x, list_transform(f.ring, lambda p: p[2]) AS y
FROM f JOIN countries c ON c.SHORT_NAME = f.name
WHERE f.ring IS NOT NULL
