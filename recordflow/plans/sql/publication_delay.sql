WITH e AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, fetched_at,
         CASE WHEN status BETWEEN 200 AND 299 AND json_valid(body) THEN json_extract(body, '$.results[0]') END AS r
  FROM api_responses
), complete AS (
  SELECT fetch_id, fetched_at, r->>'$.login.username' AS username FROM e
  WHERE r IS NOT NULL AND json_exists(r, '$.name.first') AND json_exists(r, '$.name.last') AND json_exists(r, '$.gender')
    AND json_exists(r, '$.location.street.number') AND json_exists(r, '$.location.street.name')
    AND json_exists(r, '$.location.city') AND json_exists(r, '$.location.state') AND json_exists(r, '$.location.country')
    AND json_exists(r, '$.location.postcode') AND json_exists(r, '$.email') AND json_exists(r, '$.login.username')
    AND json_exists(r, '$.dob.date') AND json_exists(r, '$.registered.date') AND json_exists(r, '$.phone')
    AND json_exists(r, '$.picture.medium')
), message AS (
  SELECT DISTINCT timestamp, partition, "offset", CASE WHEN json_valid(try(decode(value))) THEN try(decode(value))->>'$.username' END AS username
  FROM topic_messages
), answer AS (
  SELECT fetch_id, fetched_at, m.* EXCLUDE (username)
  FROM complete c LEFT JOIN message m ON m.username = c.username AND m.timestamp >= c.fetched_at
  QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY timestamp, partition, "offset") = 1
)
SELECT fetch_id, partition AS message_partition, "offset" AS message_offset, timestamp AS published_at,
       (epoch_us(timestamp) - epoch_us(fetched_at)) / 1e6 AS delay_seconds
FROM answer
