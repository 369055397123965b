-- The last emission of each window in every batch of the change log.
SELECT DISTINCT ON (batch_id, region, hour, "timestamp") batch_id, region, hour, "timestamp", avg_temperature, avg_humidity, avg_pressure, flood_risk
FROM metric_updates
ORDER BY batch_id, region, hour, "timestamp", emitted_at DESC, avg_temperature DESC NULLS LAST, avg_humidity DESC NULLS LAST,
         avg_pressure DESC NULLS LAST, flood_risk DESC NULLS LAST
