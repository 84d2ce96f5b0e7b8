SELECT gender, CAST(floor(age / 10) * 10 AS INTEGER) AS age_decade,
  CAST(date_trunc('month', registered) AS DATE) AS registered_month, count(*) AS profiles
FROM (SELECT d.id AS detail_id, i.id, i.first_name, i.last_name, lower(regexp_replace(i.email, '^\s+|\s+$', '', 'g')) AS email, i.username,
  d.gender, d.address, d.postcode, d.dob, d.registered, d.phone, d.picture, CAST(year(DATE '2026-07-01') - year(CAST(d.dob AS DATE))
  - CASE WHEN month(DATE '2026-07-01') < month(CAST(d.dob AS DATE))
              OR (month(DATE '2026-07-01') = month(CAST(d.dob AS DATE)) AND day(DATE '2026-07-01') < day(CAST(d.dob AS DATE)))
         THEN 1 ELSE 0 END AS INTEGER) AS age
FROM user_details d JOIN secret_users i ON i.id = d.critical_user_id
WHERE d.dob IS NOT NULL) s GROUP BY ALL
