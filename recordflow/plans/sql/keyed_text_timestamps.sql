SELECT id, strftime(dob, '%Y-%m-%dT%H:%M:%S.%gZ') AS dob, strftime(registered, '%Y-%m-%dT%H:%M:%S.%gZ') AS registered FROM staged_users
