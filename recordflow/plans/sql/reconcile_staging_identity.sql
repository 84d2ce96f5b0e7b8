SELECT id, 'staging_only' AS side, email FROM staged_users s WHERE NOT EXISTS (SELECT 1 FROM secret_users i WHERE i.id = s.id)
UNION ALL
SELECT id, 'identity_only', email FROM secret_users i WHERE NOT EXISTS (SELECT 1 FROM staged_users s WHERE s.id = i.id)
