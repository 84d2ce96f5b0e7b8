SELECT id, email, problem FROM (
  SELECT id, email, CASE
    WHEN email IS NULL THEN 'null'
    WHEN regexp_matches(email, '\s') THEN 'space'
    WHEN length(email) - length(replace(email, '@', '')) <> 1 THEN 'at_count'
    WHEN split_part(email, '@', 1) = '' THEN 'local'
    WHEN split_part(email, '@', 2) = '' OR NOT contains(split_part(email, '@', 2), '.')
         OR starts_with(split_part(email, '@', 2), '.') OR ends_with(split_part(email, '@', 2), '.') THEN 'domain'
  END AS problem FROM staged_users) x
WHERE problem IS NOT NULL
