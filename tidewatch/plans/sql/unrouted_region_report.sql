-- Region texts the map does not route, NULL included.
SELECT region, count(*) AS n_readings, min(arrival_time) AT TIME ZONE 'UTC' AS first_arrival,
       max(arrival_time) AT TIME ZONE 'UTC' AS last_arrival
FROM sensor_readings WHERE region IS NULL OR region NOT IN (SELECT region FROM region_zones)
GROUP BY region
