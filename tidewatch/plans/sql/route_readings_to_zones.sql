-- Readings of exactly mapped regions with their zone.
SELECT r.sensor_id, r.temperature, r.humidity, r.pressure, r."timestamp", r.region, r.location,
       r.arrival_time AT TIME ZONE 'UTC' AS arrival_time, r.batch_id, z.zone
FROM sensor_readings r JOIN region_zones z ON r.region = z.region
