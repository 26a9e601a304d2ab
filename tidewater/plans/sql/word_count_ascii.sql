-- Lower-cased pieces of post texts between non-ASCII-word characters.
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(lower(text), '[A-Za-z0-9_]+')) AS word FROM posts)
GROUP BY word
