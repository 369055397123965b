-- One region's v1 rows (hour = first 13 characters) within an hour range, newest first.
SELECT region, substr("timestamp", 1, 13) AS hour, "timestamp", avg_temperature, avg_humidity, avg_pressure, flood_risk,
       CAST(row_number() OVER (ORDER BY "timestamp" DESC) AS INTEGER) AS position
FROM sensor_metrics
WHERE region = 'Meruna' AND substr("timestamp", 1, 13) BETWEEN '2025-05-01 00' AND '2025-05-31 23'
