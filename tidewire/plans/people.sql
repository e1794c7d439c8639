-- Extended JSON people lines as typed rows, one per object id (the smallest line winning).
WITH x AS (
    SELECT json_extract_string(line, '/_id/$oid') AS _id, line,
           json_extract_string(line, '/name') AS name,
           TRY_CAST(json_extract(line, '/tags') AS VARCHAR[]) AS tags,
           json_type(line, '/birthday') AS t,
           json_type(line, '/birthday/$date') AS dt,
           json_extract_string(line, '/birthday/$date') AS date_text,
           json_extract_string(line, '/birthday/$date/$numberLong') AS date_ms,
           json_extract_string(line, '/birthday') AS text
    FROM people_json
    WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '/_id/$oid') = 'VARCHAR'
),
one AS (SELECT _id, min(line) AS line FROM x GROUP BY _id),
k AS (
    SELECT x.*,
           CASE WHEN t IS NULL THEN 'missing'
                WHEN t = 'NULL' THEN 'null'
                WHEN t = 'VARCHAR' THEN 'string'
                WHEN t = 'OBJECT' AND (dt = 'VARCHAR' OR date_ms IS NOT NULL) THEN 'date'
                ELSE 'other' END AS birthday_kind
    FROM x JOIN one ON x._id = one._id AND x.line = one.line
)
SELECT DISTINCT _id, name, tags, birthday_kind,
       CASE WHEN birthday_kind = 'date' THEN coalesce(epoch_ms(TRY_CAST(date_ms AS BIGINT)), TRY_CAST(date_text AS TIMESTAMP)) END
           AS birthday_date,
       CASE WHEN birthday_kind = 'string' THEN text END AS birthday_text
FROM k
