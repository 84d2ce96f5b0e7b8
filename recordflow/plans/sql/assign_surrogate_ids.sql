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
SELECT "partition", "offset",
  coalesce((SELECT max(id) FROM staged_users), 0) + row_number() OVER (ORDER BY "timestamp", "partition", "offset") AS id
FROM p
