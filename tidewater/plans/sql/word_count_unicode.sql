-- Lower-cased Unicode words of post texts, inner apostrophes kept.
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(lower(text), '[\pL\pN_]+(?:''[\pL\pN_]+)*')) AS word FROM posts)
GROUP BY word
