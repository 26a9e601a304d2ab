-- Minutes since the previous view and a 0-based session number (gap > 30 minutes).
WITH g AS (
  SELECT visit_id, user_id, ts,
         coalesce(floor(epoch(ts))::BIGINT - lag(floor(epoch(ts))::BIGINT) OVER w, 0) AS gap
  FROM {{_distinct_visits}} v
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, visit_id))
SELECT visit_id, user_id, ts, gap / 60.0 AS minutes_since_prev,
       sum(CASE WHEN gap > 1800 THEN 1 ELSE 0 END)
         OVER (PARTITION BY user_id ORDER BY ts, visit_id ROWS UNBOUNDED PRECEDING)::INTEGER AS session
FROM g
