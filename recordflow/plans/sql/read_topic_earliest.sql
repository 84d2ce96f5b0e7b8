SELECT topic, "partition", "offset", "timestamp", decode(value) AS value_text
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages) m
