WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value,
         try(decode(value)) AS t
  FROM topic_messages
), p AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN json_valid(t) THEN t->>'$.first_name' END AS first_name,
         CASE WHEN json_valid(t) THEN t->>'$.last_name' END AS last_name,
         CASE WHEN json_valid(t) THEN t->>'$.gender' END AS gender,
         CASE WHEN json_valid(t) THEN t->>'$.address' END AS address,
         CASE WHEN json_valid(t) THEN t->>'$.postcode' END AS postcode,
         CASE WHEN json_valid(t) THEN t->>'$.email' END AS email,
         CASE WHEN json_valid(t) THEN t->>'$.username' END AS username,
         CASE WHEN json_valid(t) THEN t->>'$.dob' END AS dob,
         CASE WHEN json_valid(t) THEN t->>'$.registered' END AS registered,
         CASE WHEN json_valid(t) THEN t->>'$.phone' END AS phone,
         CASE WHEN json_valid(t) THEN t->>'$.picture' END AS picture
  FROM m WHERE CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END
)
, w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY first_name, last_name, email
                                              ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
                 FROM p WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL) x WHERE rn = 1
)
SELECT first_name, last_name, gender, address, postcode, email, username, strftime(CAST((CASE WHEN regexp_full_match(dob, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$') THEN try_cast(dob AS TIMESTAMPTZ) END) AT TIME ZONE 'UTC' AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%gZ') AS dob, strftime(CAST((CASE WHEN regexp_full_match(registered, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$') THEN try_cast(registered AS TIMESTAMPTZ) END) AT TIME ZONE 'UTC' AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%gZ') AS registered, phone, picture FROM w
UNION ALL
SELECT first_name, last_name, gender, address, postcode, email, username, dob, registered, phone, picture FROM keyed_users k
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.first_name = k.first_name AND w.last_name = k.last_name AND w.email = k.email)
