SELECT CASE WHEN contains(email, '@') THEN lower(regexp_replace(string_split(email, '@')[-1], '^\s+|\s+$', '', 'g')) END AS domain,
  count(*) AS profiles
FROM staged_users GROUP BY 1
