SELECT "partition", "offset", "timestamp", CAST(floor((epoch_us(ahead) - epoch_us("timestamp")) / 1000) AS BIGINT) AS lag_ms
FROM (SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
      FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages) m) x
WHERE epoch_us(ahead) - epoch_us("timestamp") > 600000000
