SELECT id, 'first_name:null' AS rule FROM staged_users WHERE first_name IS NULL
UNION ALL
SELECT id, 'last_name:null' AS rule FROM staged_users WHERE last_name IS NULL
UNION ALL
SELECT id, 'email:null' AS rule FROM staged_users WHERE email IS NULL
UNION ALL
SELECT id, 'username:null' AS rule FROM staged_users WHERE username IS NULL
UNION ALL
SELECT id, 'first_name:too_long' FROM staged_users WHERE length(first_name) > 50
UNION ALL
SELECT id, 'last_name:too_long' FROM staged_users WHERE length(last_name) > 50
UNION ALL
SELECT id, 'email:too_long' FROM staged_users WHERE length(email) > 100
UNION ALL
SELECT id, 'username:too_long' FROM staged_users WHERE length(username) > 50
UNION ALL
SELECT id, 'gender:too_long' FROM staged_users WHERE length(gender) > 10
UNION ALL
SELECT id, 'postcode:too_long' FROM staged_users WHERE length(postcode) > 50
UNION ALL
SELECT id, 'phone:too_long' FROM staged_users WHERE length(phone) > 20
