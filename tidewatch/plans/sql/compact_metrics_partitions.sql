-- The compacted v1 table holds exactly the migrated rows.
SELECT region, substr("timestamp", 1, 13) AS hour, "timestamp", avg_temperature, avg_humidity, avg_pressure, flood_risk
FROM sensor_metrics
