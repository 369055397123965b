-- Mean measures per region text and epoch-aligned 5-minute window of readings with a strict event time.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM sensor_readings)
SELECT region,
       time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
       avg(temperature::DOUBLE) AS avg_temperature, avg(humidity::DOUBLE) AS avg_humidity,
       avg(pressure::DOUBLE) AS avg_pressure, count(*) AS n_readings
FROM r WHERE event_time IS NOT NULL AND region IS NOT NULL
GROUP BY 1, 2, 3
