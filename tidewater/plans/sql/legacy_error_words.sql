-- Upper-cased tokens and positions of lines whose first token is 'ERROR:'.
SELECT upper(t[i]) AS word, (i - 1)::INTEGER AS position
FROM (SELECT t, generate_subscripts(t, 1) AS i FROM {{_app_tokens}} a WHERE t[1] = 'ERROR:')
