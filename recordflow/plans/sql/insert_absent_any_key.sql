SELECT id, email, username FROM staged_users s
WHERE NOT EXISTS (SELECT 1 FROM secret_users i WHERE i.email = s.email)
  AND NOT EXISTS (SELECT 1 FROM secret_users i WHERE i.username = s.username)
