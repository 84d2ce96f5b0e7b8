SELECT id, first_name, last_name, email, username, 'initial' AS load_id FROM secret_users
