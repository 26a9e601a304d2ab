-- ERROR lines and their tokens 3 onward.
SELECT line, array_to_string(t[4:], ' ') AS message FROM {{_app_tokens}} a WHERE t[3] = 'ERROR'
