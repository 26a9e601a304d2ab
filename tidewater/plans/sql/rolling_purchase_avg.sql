-- Mean purchase over the date and the seven dates before it.
SELECT visit_id, user_id, purchase_date,
       avg(amount) OVER (PARTITION BY user_id ORDER BY purchase_date
                         RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW) AS rolling_avg
FROM {{_purchases}} p
