-- The dashboard's selector choices from the exported rows.
WITH e AS ({dashboard_export})
SELECT DISTINCT field, value FROM (
    SELECT 'mois' AS field, CAST(mois AS VARCHAR) AS value FROM e
    UNION ALL SELECT 'langue', langue FROM e
    UNION ALL SELECT 'FIPS', FIPS FROM e
    UNION ALL SELECT 'acteur', acteur FROM e
) WHERE value IS NOT NULL
