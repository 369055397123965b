-- Per window key: emissions and how far the last emission moved temperature and risk from the first.
WITH d AS (SELECT DISTINCT * FROM metric_updates),
o AS (SELECT *, row_number() OVER (PARTITION BY region, hour, "timestamp" ORDER BY batch_id, emitted_at, avg_temperature NULLS FIRST, flood_risk NULLS FIRST, avg_humidity NULLS FIRST, avg_pressure NULLS FIRST) AS a,
             row_number() OVER (PARTITION BY region, hour, "timestamp" ORDER BY batch_id DESC, emitted_at DESC, avg_temperature DESC NULLS LAST, flood_risk DESC NULLS LAST, avg_humidity DESC NULLS LAST, avg_pressure DESC NULLS LAST) AS b,
             count(*) OVER (PARTITION BY region, hour, "timestamp") AS n
      FROM d)
SELECT f.region, f.hour, f."timestamp", f.n AS n_emissions, f.batch_id AS first_batch_id, l.batch_id AS last_batch_id,
       l.avg_temperature::DOUBLE - f.avg_temperature::DOUBLE AS temperature_change, l.flood_risk::DOUBLE - f.flood_risk::DOUBLE AS risk_change
FROM o f JOIN o l ON f.region = l.region AND f.hour = l.hour AND f."timestamp" = l."timestamp" AND f.a = 1 AND l.b = 1
