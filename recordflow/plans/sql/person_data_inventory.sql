WITH message AS (
  SELECT DISTINCT ON (topic, partition, "offset") try(decode(value)) AS t FROM topic_messages
), fetched AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, CASE WHEN json_valid(body) THEN json_extract(body, '$.results[*]') END AS people
  FROM api_responses
), named AS (
  SELECT DISTINCT 'fetches' AS kind, fetch_id AS r, lower(regexp_replace(p->>'$.email', '^\s+|\s+$', '', 'g')) AS email
  FROM (SELECT fetch_id, unnest(people) AS p FROM fetched)
  UNION ALL SELECT 'messages', 0, CASE WHEN json_valid(t) THEN t->>'$.email' END FROM message
  UNION ALL SELECT 'landing', 0, email FROM landing_users
  UNION ALL SELECT 'staged', 0, email FROM staged_users
  UNION ALL SELECT 'identity', 0, email FROM secret_users
  UNION ALL SELECT 'details', 0, email FROM user_details d JOIN secret_users s ON s.id = d.critical_user_id
  UNION ALL SELECT 'keyed', 0, email FROM keyed_users
), person AS (SELECT kind, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM named)
SELECT email, count(*) FILTER (kind = 'fetches') AS fetches, count(*) FILTER (kind = 'messages') AS messages,
       count(*) FILTER (kind = 'landing') AS landing, count(*) FILTER (kind = 'staged') AS staged,
       count(*) FILTER (kind = 'identity') AS identity, count(*) FILTER (kind = 'details') AS details,
       count(*) FILTER (kind = 'keyed') AS keyed
FROM person WHERE email <> '' GROUP BY email
