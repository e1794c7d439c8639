-- People (one per object id, the smallest line winning) whose birthday is stored as text.
WITH x AS (
    SELECT json_extract_string(line, '/_id/$oid') AS _id, line,
           json_type(line, '/birthday') AS kind, json_extract_string(line, '/birthday') AS text
    FROM people_json
    WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '/_id/$oid') = 'VARCHAR'
),
one AS (SELECT _id, min(line) AS line FROM x GROUP BY _id)
SELECT DISTINCT x._id, x.text AS birthday_text FROM x JOIN one ON x._id = one._id AND x.line = one.line
WHERE x.kind = 'VARCHAR'
