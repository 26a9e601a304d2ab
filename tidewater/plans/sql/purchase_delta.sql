-- Each purchase minus the user's previous purchase.
SELECT visit_id, user_id, amount, prev_amount, amount - prev_amount AS delta
FROM (SELECT visit_id, user_id, amount,
             lag(amount) OVER (PARTITION BY user_id ORDER BY ts, visit_id) AS prev_amount
      FROM {{_purchases}} p)
