SELECT id FROM staged_users s WHERE NOT EXISTS (SELECT 1 FROM user_details d WHERE d.critical_user_id = s.id)
