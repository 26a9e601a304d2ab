-- Highest TMAX reading per station, the -9999 missing marker skipped.
SELECT station_id, max(value) AS max_value FROM weather
WHERE obs_type = 'TMAX' AND value IS NOT NULL AND value <> -9999
GROUP BY station_id
