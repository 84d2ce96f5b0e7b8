SELECT CASE WHEN contains(address, ', ') THEN regexp_replace(string_split(address, ', ')[-1], '^\s+|\s+$', '', 'g') END AS country,
  count(*) AS profiles
FROM staged_users GROUP BY 1
