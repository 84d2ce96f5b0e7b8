SELECT id, critical_user_id, gender, address, postcode, dob, registered, phone, picture, 'initial' AS load_id FROM user_details
