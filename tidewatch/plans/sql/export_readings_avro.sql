-- Readings that meet the required-field contract, as exported.
SELECT sensor_id, temperature, humidity, pressure, "timestamp", region, location FROM sensor_readings
WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL AND pressure IS NOT NULL
  AND "timestamp" IS NOT NULL AND region IS NOT NULL AND location.latitude IS NOT NULL AND location.longitude IS NOT NULL
