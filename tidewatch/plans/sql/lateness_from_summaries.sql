-- Exact lateness percentiles per zone and UTC day of arrival.
WITH r AS (
  SELECT zone, arrival_time::TIMESTAMP::DATE AS day,
         epoch(date_trunc('second', arrival_time))::BIGINT - epoch(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'))::BIGINT AS l
  FROM sensor_readings JOIN region_zones USING (region)
  WHERE regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'))
SELECT zone, day, count(l) AS n_readings, quantile_disc(l, 0.5) AS median_lateness, quantile_disc(l, 0.95) AS p95_lateness,
       quantile_disc(l, 0.99) AS p99_lateness, quantile_disc(l, 0.999) AS p999_lateness
FROM r WHERE l IS NOT NULL GROUP BY ALL
