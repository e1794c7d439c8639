-- Birthdays cleaned: stored dates kept, texts parsed by ISO date, 'March 4, 1961', '4 Mar 1961' or month-first
-- '03/04/1961' (whole text, real dates only), with a status per person.
WITH p AS ({people}),
parsed AS (
    SELECT *, CAST(coalesce(
        try_strptime(birthday_text, '%Y-%m-%d'),
        try_strptime(birthday_text, '%B %-d, %Y'),
        try_strptime(birthday_text, '%-d %b %Y'),
        try_strptime(birthday_text, '%m/%d/%Y')
    ) AS DATE) AS d
    FROM p
)
SELECT _id,
       CASE WHEN birthday_kind = 'date' THEN birthday_date WHEN birthday_kind = 'string' THEN CAST(d AS TIMESTAMP) END AS birthday,
       CASE WHEN birthday_kind = 'date' THEN 'date'
            WHEN birthday_kind = 'string' AND d IS NOT NULL THEN 'parsed'
            WHEN birthday_kind = 'string' THEN 'failed'
            WHEN birthday_kind IN ('null', 'missing') THEN birthday_kind
            ELSE 'failed' END AS status,
       birthday_text
FROM parsed
