SELECT id, first_name, last_name, email, username FROM staged_users
