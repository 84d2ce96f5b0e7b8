WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", value, try(decode(value)) AS t
  FROM topic_messages
)
SELECT "partition", "offset",
  CASE WHEN value IS NULL THEN 'null' WHEN octet_length(value) = 0 THEN 'empty'
       WHEN t IS NULL THEN 'malformed' WHEN json_valid(t) THEN 'not_object' ELSE 'malformed' END AS reason,
  t AS payload
FROM m
WHERE NOT coalesce(CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END, false)
