-- Each mapped region's windows with the hour's latest rainfall.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM sensor_readings),
w AS (SELECT r.region, time_bucket(INTERVAL 5 MINUTE, r.event_time) AS window_start, count(*) AS n_readings
      FROM r JOIN region_zones z ON r.region = z.region WHERE r.event_time IS NOT NULL GROUP BY 1, 2),
rain AS (
  SELECT region, hour, rainfall_mm AS rainfall FROM (
    SELECT *, row_number() OVER (PARTITION BY region, hour ORDER BY reported_at DESC, rainfall_mm DESC NULLS LAST) AS rn
    FROM rainfall_hourly) WHERE rn = 1)
SELECT w.region, strftime(w.window_start, '%Y-%m-%d %H') AS hour, w.window_start, w.n_readings, rain.rainfall
FROM w LEFT JOIN rain ON rain.region = w.region AND rain.hour = strftime(w.window_start, '%Y-%m-%d %H')
