SELECT run_id, fetch_id, fetched_at, coalesce(status BETWEEN 200 AND 299 AND body IS NOT NULL, false) AS ok
FROM (SELECT DISTINCT ON (fetch_id) * FROM api_responses) f
WHERE fetched_at >= run_started_at AND fetched_at < run_started_at + INTERVAL 60 SECOND
