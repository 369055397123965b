-- Migrated rows, those over 90 days older than the newest in the archive.
SELECT region, substr("timestamp", 1, 13) AS hour, "timestamp", avg_temperature, avg_humidity, avg_pressure, flood_risk,
       CASE WHEN date_diff('day', CAST(substr("timestamp", 1, 10) AS DATE), (SELECT max(CAST(substr("timestamp", 1, 10) AS DATE)) FROM sensor_metrics)) > 90
            THEN 'archive' ELSE 'live' END AS tier
FROM sensor_metrics
