WITH k AS (SELECT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS ne FROM keyed_users),
b AS (SELECT d.id AS detail_id, lower(regexp_replace(i.email, '^\s+|\s+$', '', 'g')) AS ne, i.username, d.gender, d.postcode, d.phone, d.address, d.picture
      FROM user_details d JOIN secret_users i ON i.id = d.critical_user_id)
SELECT k.email, k.first_name, k.last_name, b.detail_id, 'username' AS field, k.username AS speed_value, b.username AS batch_value FROM k JOIN b ON k.ne = b.ne WHERE k.username IS DISTINCT FROM b.username
UNION ALL
SELECT k.email, k.first_name, k.last_name, b.detail_id, 'gender' AS field, k.gender AS speed_value, b.gender AS batch_value FROM k JOIN b ON k.ne = b.ne WHERE k.gender IS DISTINCT FROM b.gender
UNION ALL
SELECT k.email, k.first_name, k.last_name, b.detail_id, 'postcode' AS field, k.postcode AS speed_value, b.postcode AS batch_value FROM k JOIN b ON k.ne = b.ne WHERE k.postcode IS DISTINCT FROM b.postcode
UNION ALL
SELECT k.email, k.first_name, k.last_name, b.detail_id, 'phone' AS field, k.phone AS speed_value, b.phone AS batch_value FROM k JOIN b ON k.ne = b.ne WHERE k.phone IS DISTINCT FROM b.phone
UNION ALL
SELECT k.email, k.first_name, k.last_name, b.detail_id, 'address' AS field, k.address AS speed_value, b.address AS batch_value FROM k JOIN b ON k.ne = b.ne WHERE k.address IS DISTINCT FROM b.address
UNION ALL
SELECT k.email, k.first_name, k.last_name, b.detail_id, 'picture' AS field, k.picture AS speed_value, b.picture AS batch_value FROM k JOIN b ON k.ne = b.ne WHERE k.picture IS DISTINCT FROM b.picture
