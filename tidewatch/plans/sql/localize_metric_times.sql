-- Stored UTC window times in each mapped region's local wall-clock time.
SELECT m.region, m."timestamp", z.time_zone,
       strftime(timezone(z.time_zone, strptime(m."timestamp", '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC'), '%Y-%m-%d %H:%M:%S') AS local_timestamp,
       m.avg_temperature, m.flood_risk
FROM sensor_metrics m JOIN region_zones z ON m.region = z.region
