-- Quality-rule counts and error rate by zone, region and hour with rollup subtotals.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM sensor_readings),
c AS (SELECT r.*, z.zone, strftime(r.event_time, '%Y-%m-%d %H') AS hour
      FROM r JOIN region_zones z ON r.region = z.region WHERE r.event_time IS NOT NULL)
SELECT zone, region, hour, count(*) AS n_readings,
       count(*) FILTER (WHERE coalesce(isnan(temperature) OR temperature < -50 OR temperature > 70, false)) AS n_out_of_range,
       count(*) FILTER (WHERE sensor_id IS NULL) AS n_missing_sensor,
       count(*) FILTER (WHERE coalesce(isnan(temperature) OR temperature < -50 OR temperature > 70, false) OR sensor_id IS NULL) / count(*) AS error_rate
FROM c GROUP BY ROLLUP (zone, region, hour)
