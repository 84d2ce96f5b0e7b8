SELECT id AS critical_user_id, gender, address, postcode, dob, registered, phone, picture FROM staged_users
