-- The page of the user's next view.
SELECT visit_id, user_id, page, lead(page) OVER (PARTITION BY user_id ORDER BY ts, visit_id) AS next_page
FROM {{_distinct_visits}} v
