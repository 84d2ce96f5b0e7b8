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
, k AS (
  SELECT *, lag(struct_pack(gender := gender, address := address, postcode := postcode, username := username, dob := dob, registered := registered, phone := phone, picture := picture)) OVER w AS prev,
         row_number() OVER w AS rn
  FROM p WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL
  WINDOW w AS (PARTITION BY first_name, last_name, email ORDER BY "timestamp", "partition", "offset")
), v AS (
  SELECT * FROM k WHERE rn = 1 OR gender IS DISTINCT FROM prev.gender OR address IS DISTINCT FROM prev.address OR postcode IS DISTINCT FROM prev.postcode OR username IS DISTINCT FROM prev.username OR dob IS DISTINCT FROM prev.dob OR registered IS DISTINCT FROM prev.registered OR phone IS DISTINCT FROM prev.phone OR picture IS DISTINCT FROM prev.picture
)
SELECT first_name, last_name, email, gender, address, postcode, username, dob, registered, phone, picture, "timestamp" AS valid_from,
  lead("timestamp") OVER (PARTITION BY first_name, last_name, email ORDER BY "timestamp", "partition", "offset") AS valid_to,
  lead("timestamp") OVER (PARTITION BY first_name, last_name, email ORDER BY "timestamp", "partition", "offset") IS NULL AS is_current,
  "partition", "offset"
FROM v
