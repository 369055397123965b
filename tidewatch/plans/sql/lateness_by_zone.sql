-- Exact discrete lateness percentiles per processing zone of exactly mapped regions.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM sensor_readings),
l AS (
  SELECT z.zone, CAST(floor(epoch(r.arrival_time)) AS BIGINT) - CAST(epoch(r.event_time) AS BIGINT) AS lateness
  FROM r JOIN region_zones z ON r.region = z.region WHERE r.event_time IS NOT NULL)
SELECT zone, count(*) AS n_readings,
       quantile_disc(lateness, 0.5) AS median_lateness, quantile_disc(lateness, 0.95) AS p95_lateness,
       quantile_disc(lateness, 0.99) AS p99_lateness, quantile_disc(lateness, 0.999) AS p999_lateness
FROM l GROUP BY zone
