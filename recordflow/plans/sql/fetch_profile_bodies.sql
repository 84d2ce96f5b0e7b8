SELECT fetch_id, run_id, fetched_at, body
FROM (SELECT DISTINCT ON (fetch_id) * FROM api_responses) f
WHERE status BETWEEN 200 AND 299 AND body IS NOT NULL
