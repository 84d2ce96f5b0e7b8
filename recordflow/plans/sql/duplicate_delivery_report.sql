SELECT 'reread' AS kind, "partition", "offset", count(*) AS copies
FROM topic_messages GROUP BY "partition", "offset" HAVING count(*) > 1
UNION ALL
SELECT 'resent', arg_min("partition", ("timestamp", "partition", "offset")), arg_min("offset", ("timestamp", "partition", "offset")), count(*)
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages) m
WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value HAVING count(*) > 1
