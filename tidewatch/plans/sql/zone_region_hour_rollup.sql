-- Readings and clean-temperature mean by zone, region and hour with rollup subtotals.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM sensor_readings),
c AS (SELECT r.*, z.zone, strftime(r.event_time, '%Y-%m-%d %H') AS hour
      FROM r JOIN region_zones z ON r.region = z.region WHERE r.event_time IS NOT NULL)
SELECT zone, region, hour, count(*) AS n_readings, count(CASE WHEN temperature IS NOT NULL AND NOT isnan(temperature) AND temperature BETWEEN -50 AND 70 THEN temperature END) AS n_clean, avg((CASE WHEN temperature IS NOT NULL AND NOT isnan(temperature) AND temperature BETWEEN -50 AND 70 THEN temperature END)::DOUBLE) AS avg_temperature
FROM c GROUP BY ROLLUP (zone, region, hour)
