-- Whitespace-free tokens of post texts, case and punctuation kept.
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(text, '\S+')) AS word FROM posts)
GROUP BY word
