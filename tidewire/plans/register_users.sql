-- Sign-up decisions: the first request per exact email (by time, then id) is accepted.
SELECT _id, email,
       _id = first_value(_id) OVER (PARTITION BY email ORDER BY registered_at, _id) AS accepted,
       first_value(_id) OVER (PARTITION BY email ORDER BY registered_at, _id) AS kept_id
FROM site_users
