-- Exact distinct sensors per mapped region and event hour (the approximate query must lie within 15%).
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM sensor_readings),
c AS (SELECT r.*, z.zone, strftime(r.event_time, '%Y-%m-%d %H') AS hour
      FROM r JOIN region_zones z ON r.region = z.region WHERE r.event_time IS NOT NULL)
SELECT region, hour, count(*) AS n_readings, count(DISTINCT sensor_id) AS approx_sensors
FROM c WHERE sensor_id IS NOT NULL GROUP BY 1, 2
