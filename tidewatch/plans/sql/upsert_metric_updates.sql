-- Keyed table from batches before 1440, upserted with the latest writes of later batches.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY region, hour, "timestamp", batch_id >= 1440
                                              ORDER BY batch_id DESC, emitted_at DESC, avg_temperature DESC NULLS LAST,
                                                       avg_humidity DESC NULLS LAST, avg_pressure DESC NULLS LAST,
                                                       flood_risk DESC NULLS LAST) AS rn
                 FROM metric_updates) WHERE rn = 1),
target AS (SELECT * FROM latest WHERE batch_id < 1440),
new AS (SELECT * FROM latest WHERE batch_id >= 1440)
SELECT region, hour, "timestamp", avg_temperature, avg_humidity, avg_pressure, flood_risk FROM new
UNION ALL
SELECT t.region, t.hour, t."timestamp", t.avg_temperature, t.avg_humidity, t.avg_pressure, t.flood_risk
FROM target t ANTI JOIN new n USING (region, hour, "timestamp")
