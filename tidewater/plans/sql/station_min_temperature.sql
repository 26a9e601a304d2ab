-- Lowest TMIN reading per station, the -9999 missing marker skipped.
SELECT station_id, min(value) AS min_value FROM weather
WHERE obs_type = 'TMIN' AND value IS NOT NULL AND value <> -9999
GROUP BY station_id
