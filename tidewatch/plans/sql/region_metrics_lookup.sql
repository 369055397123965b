-- One region's stored metrics, newest first, with positions.
SELECT region, "timestamp", avg_temperature, flood_risk,
       CAST(row_number() OVER (ORDER BY "timestamp" DESC) AS INTEGER) AS position
FROM sensor_metrics WHERE region = 'Meruna'
