-- Each region's current hourly means less those of its stored history at the same hour of day.
WITH now AS ({compact_metric_updates}),
h AS (SELECT region, substr("timestamp", 12, 2) AS clock, count(*) AS n,
             avg(avg_temperature::DOUBLE) FILTER (NOT isnan(avg_temperature)) AS t,
             avg(avg_humidity::DOUBLE) FILTER (NOT isnan(avg_humidity)) AS h,
             avg(avg_pressure::DOUBLE) FILTER (NOT isnan(avg_pressure)) AS p
      FROM sensor_metrics GROUP BY ALL),
c AS (SELECT region, hour,
             avg(avg_temperature::DOUBLE) FILTER (NOT isnan(avg_temperature)) AS t,
             avg(avg_humidity::DOUBLE) FILTER (NOT isnan(avg_humidity)) AS h,
             avg(avg_pressure::DOUBLE) FILTER (NOT isnan(avg_pressure)) AS p
      FROM now GROUP BY ALL)
SELECT c.region, c.hour, coalesce(h.n, 0) AS n_history,
       c.t - h.t AS temperature_departure, c.h - h.h AS humidity_departure, c.p - h.p AS pressure_departure
FROM c LEFT JOIN h ON h.region = c.region AND h.clock = substr(c.hour, 12, 2)
