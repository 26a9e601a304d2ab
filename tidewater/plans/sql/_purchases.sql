(SELECT *, (ts AT TIME ZONE 'UTC')::DATE AS purchase_date FROM {{_distinct_visits}} v WHERE amount IS NOT NULL)
