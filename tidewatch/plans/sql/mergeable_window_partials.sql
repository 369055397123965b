-- Sums and counts per mapped region, window and landing batch.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM sensor_readings),
c AS (SELECT r.*, z.zone, strftime(r.event_time, '%Y-%m-%d %H') AS hour
      FROM r JOIN region_zones z ON r.region = z.region WHERE r.event_time IS NOT NULL)
SELECT region, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, batch_id, count(*) AS n_rows,
       sum(temperature::DOUBLE) AS sum_temperature, count(temperature) AS n_temperature,
       sum(humidity::DOUBLE) AS sum_humidity, count(humidity) AS n_humidity,
       sum(pressure::DOUBLE) AS sum_pressure, count(pressure) AS n_pressure
FROM c GROUP BY 1, 2, 3
