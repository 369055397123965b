-- Every stored row with its position, newest first within its region.
SELECT region, "timestamp", avg_temperature, avg_humidity, avg_pressure, flood_risk,
       CAST(row_number() OVER (PARTITION BY region ORDER BY "timestamp" DESC) AS INTEGER) AS position
FROM sensor_metrics
