-- Cumulative purchase amount per user up to and including each date.
SELECT visit_id, user_id, purchase_date, amount,
       sum(amount) OVER (PARTITION BY user_id ORDER BY purchase_date
                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM {{_purchases}} p
