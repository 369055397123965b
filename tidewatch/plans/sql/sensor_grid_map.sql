-- Readings per one-degree cell and event hour.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM sensor_readings)
SELECT CAST(floor(location.latitude) AS INTEGER) AS cell_lat, CAST(floor(location.longitude) AS INTEGER) AS cell_lon,
       strftime(event_time, '%Y-%m-%d %H') AS hour, count(*) AS n_readings, count(DISTINCT sensor_id) AS n_sensors,
       avg((CASE WHEN temperature IS NOT NULL AND NOT isnan(temperature) AND temperature BETWEEN -50 AND 70 THEN temperature END)::DOUBLE) AS avg_temperature, avg(CASE WHEN NOT isnan(humidity) THEN humidity::DOUBLE END) AS avg_humidity
FROM r WHERE event_time IS NOT NULL AND location.latitude IS NOT NULL AND location.longitude IS NOT NULL
GROUP BY 1, 2, 3
