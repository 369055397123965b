-- Latest window metrics rescored with the latest rainfall; changed marks a new risk.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY region, hour, "timestamp"
                                              ORDER BY batch_id DESC, emitted_at DESC, avg_temperature DESC NULLS LAST,
                                                       avg_humidity DESC NULLS LAST, avg_pressure DESC NULLS LAST,
                                                       flood_risk DESC NULLS LAST) AS rn
                 FROM metric_updates) WHERE rn = 1),
rain AS (
  SELECT region, hour, rainfall_mm AS rainfall FROM (
    SELECT *, row_number() OVER (PARTITION BY region, hour ORDER BY reported_at DESC, rainfall_mm DESC NULLS LAST) AS rn
    FROM rainfall_hourly) WHERE rn = 1),
s AS (SELECT l.*, rain.rainfall, CAST(1.0 / (1.0 + exp(-(-4.0 + 0.02::DOUBLE * (l.avg_temperature::DOUBLE - 30.0) + 0.04::DOUBLE * l.avg_humidity::DOUBLE - 0.05::DOUBLE * (l.avg_pressure::DOUBLE - 1013.0) + 0.08::DOUBLE * rain.rainfall))) AS FLOAT) AS new_risk
      FROM latest l LEFT JOIN rain ON rain.region = l.region AND rain.hour = l.hour)
SELECT region, hour, "timestamp", avg_temperature, avg_humidity, avg_pressure, rainfall, new_risk AS flood_risk,
       new_risk IS DISTINCT FROM flood_risk AS changed
FROM s
