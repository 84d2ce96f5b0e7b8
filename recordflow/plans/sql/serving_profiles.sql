WITH recent AS (
  SELECT first_name, last_name, gender, address, postcode, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email, username,
         CAST((CASE WHEN regexp_full_match(dob, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
                  OR regexp_full_match(dob, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}\+0000')
             THEN try_cast(dob AS TIMESTAMPTZ) END) AT TIME ZONE 'UTC' AS TIMESTAMP) AS dob, CAST((CASE WHEN regexp_full_match(registered, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
                  OR regexp_full_match(registered, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}\+0000')
             THEN try_cast(registered AS TIMESTAMPTZ) END) AT TIME ZONE 'UTC' AS TIMESTAMP) AS registered, phone, picture, 'speed' AS source
  FROM keyed_users
), batch AS (
  SELECT first_name, last_name, gender, address, postcode, email, username, dob, registered, phone, picture, 'batch' AS source
  FROM (SELECT d.id AS detail_id, i.id, i.first_name, i.last_name, lower(regexp_replace(i.email, '^\s+|\s+$', '', 'g')) AS email, i.username,
  d.gender, d.address, d.postcode, d.dob, d.registered, d.phone, d.picture, CAST(year(DATE '2026-07-01') - year(CAST(d.dob AS DATE))
  - CASE WHEN month(DATE '2026-07-01') < month(CAST(d.dob AS DATE))
              OR (month(DATE '2026-07-01') = month(CAST(d.dob AS DATE)) AND day(DATE '2026-07-01') < day(CAST(d.dob AS DATE)))
         THEN 1 ELSE 0 END AS INTEGER) AS age
FROM user_details d JOIN secret_users i ON i.id = d.critical_user_id
WHERE d.dob IS NOT NULL) s
)
SELECT * FROM recent
UNION ALL
SELECT * FROM batch b WHERE NOT EXISTS (SELECT 1 FROM recent r WHERE r.email = b.email)
