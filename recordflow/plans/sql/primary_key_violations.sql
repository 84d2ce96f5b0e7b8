SELECT s.id, s.email, s.username, i.email AS held_email, i.username AS held_username
FROM staged_users s JOIN secret_users i ON i.id = s.id
WHERE s.email IS DISTINCT FROM i.email OR s.username IS DISTINCT FROM i.username
