SELECT make_timestamptz(CAST(epoch_us("timestamp") // 600000000 AS BIGINT) * 600000000) AS window_start,
  count(*) AS messages,
  count(*) FILTER (WHERE NOT coalesce(CASE WHEN json_valid(try(decode(value))) THEN json_type(try(decode(value))) = 'OBJECT' END, false)) AS unparseable
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages) m
GROUP BY 1
