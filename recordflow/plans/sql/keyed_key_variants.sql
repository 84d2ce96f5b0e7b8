SELECT first_name, last_name, email, variants
FROM (SELECT first_name, last_name, email,
             count(*) OVER (PARTITION BY lower(regexp_replace(first_name, '^\s+|\s+$', '', 'g')), lower(regexp_replace(last_name, '^\s+|\s+$', '', 'g')), lower(regexp_replace(email, '^\s+|\s+$', '', 'g'))) AS variants
      FROM keyed_users) x
WHERE variants > 1
