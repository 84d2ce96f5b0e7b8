SELECT run_id, min(run_started_at) AS run_started_at, count(*) AS fetches,
  count(*) FILTER (WHERE status BETWEEN 200 AND 299 AND body IS NOT NULL) AS ok,
  count(*) FILTER (WHERE status IS NOT NULL AND NOT status BETWEEN 200 AND 299) AS http_errors,
  count(*) FILTER (WHERE status IS NULL) AS transport_errors,
  count(*) FILTER (WHERE fetched_at >= run_started_at + INTERVAL 60 SECOND) AS overtime,
  min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM (SELECT DISTINCT ON (fetch_id) * FROM api_responses) f GROUP BY run_id
