-- Clean readings more than 3 trailing standard deviations from the previous 12 of the same sensor.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM sensor_readings),
d AS (SELECT DISTINCT * FROM r WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
        AND temperature IS NOT NULL AND NOT isnan(temperature) AND temperature BETWEEN -50 AND 70),
w AS (SELECT sensor_id, event_time, arrival_time, temperature,
             count(*) OVER p AS n, avg(temperature::DOUBLE) OVER p AS trailing_mean, stddev_samp(temperature::DOUBLE) OVER p AS trailing_std
      FROM d WINDOW p AS (PARTITION BY sensor_id ORDER BY event_time, arrival_time, temperature ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT sensor_id, event_time, arrival_time AT TIME ZONE 'UTC' AS arrival_time, temperature, trailing_mean, trailing_std,
       (temperature - trailing_mean) / trailing_std AS z
FROM w WHERE n = 12 AND trailing_std > 0 AND abs((temperature - trailing_mean) / trailing_std) > 3
