-- Exact discrete lateness percentiles per exactly mapped region.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM sensor_readings),
l AS (
  SELECT *, CAST(floor(epoch(arrival_time)) AS BIGINT) - CAST(epoch(event_time) AS BIGINT) AS lateness
  FROM r WHERE event_time IS NOT NULL)
SELECT region, count(*) AS n_readings,
       quantile_disc(lateness, 0.5) AS median_lateness, quantile_disc(lateness, 0.95) AS p95_lateness,
       quantile_disc(lateness, 0.99) AS p99_lateness, quantile_disc(lateness, 0.999) AS p999_lateness
FROM l WHERE region IN (SELECT region FROM region_zones)
GROUP BY region
