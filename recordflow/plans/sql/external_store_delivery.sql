WITH message AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp, try(decode(value)) AS v
  FROM topic_messages
), parsed AS (
  SELECT * FROM message WHERE CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' END
), keyed AS (
  SELECT *, v->>'$.first_name' AS f, v->>'$.last_name' AS l, v->>'$.email' AS e FROM parsed
), latest AS (
  SELECT * FROM keyed WHERE f IS NOT NULL AND l IS NOT NULL AND e IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY f, l, e ORDER BY timestamp DESC, topic DESC, partition DESC, "offset" DESC) = 1
)
SELECT store, topic, partition, count(*) AS held, min("offset") AS first_offset, max("offset") AS last_offset
FROM (SELECT 'append' AS store, topic, partition, "offset" FROM keyed
      UNION ALL SELECT 'upsert', topic, partition, "offset" FROM latest)
GROUP BY ALL
