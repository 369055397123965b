-- Daily means per mapped region and the change from the calendar day before.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM sensor_readings),
c AS (SELECT r.*, z.zone, strftime(r.event_time, '%Y-%m-%d %H') AS hour
      FROM r JOIN region_zones z ON r.region = z.region WHERE r.event_time IS NOT NULL),
d AS (SELECT region, CAST(event_time AS DATE) AS day, count(*) AS n_readings, avg((CASE WHEN temperature IS NOT NULL AND NOT isnan(temperature) AND temperature BETWEEN -50 AND 70 THEN temperature END)::DOUBLE) AS avg_temperature,
             avg(CASE WHEN NOT isnan(humidity) THEN humidity::DOUBLE END) AS avg_humidity,
             avg(CASE WHEN NOT isnan(pressure) THEN pressure::DOUBLE END) AS avg_pressure
      FROM c GROUP BY 1, 2)
SELECT d.*, d.avg_temperature - p.avg_temperature AS temperature_change
FROM d LEFT JOIN d p ON p.region = d.region AND p.day = d.day - INTERVAL 1 DAY
