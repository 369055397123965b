-- Per mapped region and event hour: readings, sensors, clean-temperature range and means.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM sensor_readings),
c AS (SELECT r.*, z.zone, strftime(r.event_time, '%Y-%m-%d %H') AS hour
      FROM r JOIN region_zones z ON r.region = z.region WHERE r.event_time IS NOT NULL)
SELECT region, hour, count(*) AS n_readings, count(DISTINCT sensor_id) AS n_sensors,
       min(CASE WHEN temperature IS NOT NULL AND NOT isnan(temperature) AND temperature BETWEEN -50 AND 70 THEN temperature END) AS min_temperature, max(CASE WHEN temperature IS NOT NULL AND NOT isnan(temperature) AND temperature BETWEEN -50 AND 70 THEN temperature END) AS max_temperature, avg((CASE WHEN temperature IS NOT NULL AND NOT isnan(temperature) AND temperature BETWEEN -50 AND 70 THEN temperature END)::DOUBLE) AS avg_temperature,
       avg(CASE WHEN NOT isnan(humidity) THEN humidity::DOUBLE END) AS avg_humidity
FROM c GROUP BY region, hour
