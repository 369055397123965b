-- Mapped regions' windows in the two-day span with no reading.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM sensor_readings),
c AS (SELECT r.*, z.zone, strftime(r.event_time, '%Y-%m-%d %H') AS hour
      FROM r JOIN region_zones z ON r.region = z.region WHERE r.event_time IS NOT NULL),
w AS (SELECT z.region, g.window_start FROM region_zones z,
        generate_series(TIMESTAMP '2025-06-02 00:00:00', TIMESTAMP '2025-06-03 23:55:00', INTERVAL 5 MINUTE) g(window_start))
SELECT region, window_start FROM w
WHERE (region, window_start) NOT IN (SELECT region, time_bucket(INTERVAL 5 MINUTE, event_time) FROM c)
