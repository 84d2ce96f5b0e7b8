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
SELECT "partition", "offset", pc AS postcode, dob, registered,
  NOT ((p_pc IS NOT NULL AND pc IS NULL) OR (p_dob IS NOT NULL AND dob IS NULL) OR (p_reg IS NOT NULL AND registered IS NULL)) AS ok
FROM (
  SELECT "partition", "offset", postcode AS p_pc, dob AS p_dob, registered AS p_reg,
    CASE WHEN regexp_full_match(postcode, '[0-9]+') AND try_cast(postcode AS HUGEINT) <= 2147483647
         THEN CAST(try_cast(postcode AS HUGEINT) AS INTEGER) END AS pc,
    CAST((CASE WHEN regexp_full_match(dob, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$') THEN try_cast(dob AS TIMESTAMPTZ) END) AT TIME ZONE 'UTC' AS TIMESTAMP) AS dob, CAST((CASE WHEN regexp_full_match(registered, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$') THEN try_cast(registered AS TIMESTAMPTZ) END) AT TIME ZONE 'UTC' AS TIMESTAMP) AS registered
  FROM p
) x
