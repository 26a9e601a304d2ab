-- Hashtags per post: NULL for NULL or empty text.
SELECT post_id,
       CASE WHEN text IS NULL OR text = '' THEN NULL
            ELSE len(regexp_extract_all(text, '#[\pL\pN_]+')) END::INTEGER AS num_hashtags
FROM posts
