WITH f AS (SELECT DISTINCT ON (fetch_id) * FROM api_responses),
e AS (
  SELECT *, CASE WHEN status BETWEEN 200 AND 299 AND CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_type(body, '$.results') = 'ARRAY' END
                  AND CASE WHEN json_valid(body) AND json_type(body, '$.results') = 'ARRAY' THEN json_array_length(body, '$.results') > 0 END
             THEN json_extract(body, '$.results[0]') END AS r
  FROM f
), c AS (
  SELECT *, r IS NOT NULL AND json_exists(r, '$.name.first') AND json_exists(r, '$.name.last') AND json_exists(r, '$.gender') AND json_exists(r, '$.location.street.number') AND json_exists(r, '$.location.street.name') AND json_exists(r, '$.location.city') AND json_exists(r, '$.location.state') AND json_exists(r, '$.location.country') AND json_exists(r, '$.location.postcode') AND json_exists(r, '$.email') AND json_exists(r, '$.login.username') AND json_exists(r, '$.dob.date') AND json_exists(r, '$.registered.date') AND json_exists(r, '$.phone') AND json_exists(r, '$.picture.medium') AS complete
  FROM e
)
SELECT fetch_id, r->>'$.name.first' AS first_name, r->>'$.name.last' AS last_name, r->>'$.gender' AS gender,
  coalesce(r->>'$.location.street.number', 'None') || ' ' || coalesce(r->>'$.location.street.name', 'None') || ', ' ||
  coalesce(r->>'$.location.city', 'None') || ', ' || coalesce(r->>'$.location.state', 'None') || ', ' ||
  coalesce(r->>'$.location.country', 'None') AS address,
  r->>'$.location.postcode' AS postcode, r->>'$.email' AS email, r->>'$.login.username' AS username,
  r->>'$.dob.date' AS dob, r->>'$.registered.date' AS registered, r->>'$.phone' AS phone,
  r->>'$.picture.medium' AS picture FROM c WHERE r IS NOT NULL
