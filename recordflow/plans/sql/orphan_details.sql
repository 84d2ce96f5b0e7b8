SELECT id, critical_user_id FROM user_details d WHERE NOT EXISTS (SELECT 1 FROM secret_users i WHERE i.id = d.critical_user_id)
