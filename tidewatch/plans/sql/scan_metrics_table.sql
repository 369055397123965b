-- The stored v0 metrics table as it is.
SELECT region, "timestamp", avg_temperature, avg_humidity, avg_pressure, flood_risk FROM sensor_metrics
