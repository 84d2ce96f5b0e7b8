SELECT id, first_name, last_name, gender, address, postcode, email, username, dob, registered, phone, picture FROM staged_users
