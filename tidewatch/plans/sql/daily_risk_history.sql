-- Per region and UTC day of the stored history: windows, scored windows, risk and temperature.
SELECT region, CAST(strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS day, count(*) AS n_windows,
       count(CASE WHEN NOT isnan(flood_risk) THEN flood_risk END) AS n_scored,
       avg(CASE WHEN NOT isnan(flood_risk) THEN flood_risk::DOUBLE END) AS avg_risk,
       max(CASE WHEN NOT isnan(flood_risk) THEN flood_risk END) AS max_risk,
       avg(CASE WHEN NOT isnan(avg_temperature) THEN avg_temperature::DOUBLE END) AS avg_temperature
FROM sensor_metrics GROUP BY 1, 2
