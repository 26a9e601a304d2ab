-- Sessions that reach cart, checkout and purchase in this order, per half of the users.
WITH views AS (
  SELECT s.user_id, s.session, v.page, v.amount, row_number() OVER (ORDER BY s.ts, s.visit_id) AS place
  FROM ({{visit_sessions}}) s JOIN {{_distinct_visits}} v USING (visit_id)
), carts AS (
  SELECT *, min(CASE WHEN page = '/cart' THEN place END) OVER (PARTITION BY user_id, session) AS cart FROM views
), checkouts AS (
  SELECT *, min(CASE WHEN page = '/checkout' AND place > cart THEN place END) OVER (PARTITION BY user_id, session) AS checkout FROM carts
), per_session AS (
  SELECT user_id, session, max(cart) AS cart, max(checkout) AS checkout,
         coalesce(bool_or(amount IS NOT NULL AND place >= checkout), false) AS bought
  FROM checkouts GROUP BY user_id, session
)
SELECT CASE WHEN user_id % 2 = 0 THEN 'A' ELSE 'B' END AS variant, count(DISTINCT user_id) AS users, count(*) AS sessions,
       count(cart) AS cart_sessions, count(checkout) AS checkout_sessions, count(*) FILTER (bought) AS purchase_sessions,
       count(*) FILTER (bought) / count(*) AS conversion
FROM per_session GROUP BY ALL
