-- Tokens 0, 6 and 8 of each access-log line split on single spaces.
SELECT t[1] AS ip, t[7] AS endpoint, t[9] AS http_status FROM {{_access_fields}} f
