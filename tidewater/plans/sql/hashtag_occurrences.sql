-- One row per hashtag occurrence, '#', case and repeats kept.
SELECT post_id, unnest(regexp_extract_all(text, '#[\pL\pN_]+')) AS hashtag FROM posts
