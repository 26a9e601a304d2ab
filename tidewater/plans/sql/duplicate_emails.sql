-- Trimmed, lower-cased emails on more than one raw customer row.
SELECT email, count(*) AS occurrences
FROM (SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM raw_customers)
WHERE email IS NOT NULL AND email <> '' AND email <> 'null'
GROUP BY email HAVING count(*) > 1
