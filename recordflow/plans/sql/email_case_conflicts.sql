SELECT id, email, normalized, group_rows
FROM (SELECT id, email, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS normalized, count(*) OVER (PARTITION BY lower(regexp_replace(email, '^\s+|\s+$', '', 'g'))) AS group_rows
      FROM staged_users WHERE email IS NOT NULL) x
WHERE group_rows > 1
