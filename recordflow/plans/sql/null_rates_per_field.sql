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
SELECT field, messages, nulls, nulls / messages AS null_share FROM (
  SELECT 'first_name' AS field, count(*) AS messages, count(*) FILTER (WHERE first_name IS NULL) AS nulls FROM p
UNION ALL
  SELECT 'last_name' AS field, count(*) AS messages, count(*) FILTER (WHERE last_name IS NULL) AS nulls FROM p
UNION ALL
  SELECT 'gender' AS field, count(*) AS messages, count(*) FILTER (WHERE gender IS NULL) AS nulls FROM p
UNION ALL
  SELECT 'address' AS field, count(*) AS messages, count(*) FILTER (WHERE address IS NULL) AS nulls FROM p
UNION ALL
  SELECT 'postcode' AS field, count(*) AS messages, count(*) FILTER (WHERE postcode IS NULL) AS nulls FROM p
UNION ALL
  SELECT 'email' AS field, count(*) AS messages, count(*) FILTER (WHERE email IS NULL) AS nulls FROM p
UNION ALL
  SELECT 'username' AS field, count(*) AS messages, count(*) FILTER (WHERE username IS NULL) AS nulls FROM p
UNION ALL
  SELECT 'dob' AS field, count(*) AS messages, count(*) FILTER (WHERE dob IS NULL) AS nulls FROM p
UNION ALL
  SELECT 'registered' AS field, count(*) AS messages, count(*) FILTER (WHERE registered IS NULL) AS nulls FROM p
UNION ALL
  SELECT 'phone' AS field, count(*) AS messages, count(*) FILTER (WHERE phone IS NULL) AS nulls FROM p
UNION ALL
  SELECT 'picture' AS field, count(*) AS messages, count(*) FILTER (WHERE picture IS NULL) AS nulls FROM p
) x WHERE messages > 0
