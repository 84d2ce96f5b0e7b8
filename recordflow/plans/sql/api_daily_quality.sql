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
SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS fetches,
  count(*) FILTER (WHERE status IS NULL) AS transport_errors,
  count(*) FILTER (WHERE status IS NOT NULL AND NOT status BETWEEN 200 AND 299) AS http_errors,
  count(*) FILTER (WHERE status BETWEEN 200 AND 299 AND r IS NULL) AS bad_body,
  count(*) FILTER (WHERE r IS NOT NULL AND NOT complete) AS incomplete,
  count(*) FILTER (WHERE complete) AS complete
FROM c GROUP BY 1
