-- First arrival per (sensor_id, timestamp) in stream order; rows lacking either pass through.
SELECT sensor_id, temperature, humidity, pressure, "timestamp", region, location, arrival_time AT TIME ZONE 'UTC' AS arrival_time, batch_id
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, "timestamp"
                                   ORDER BY batch_id, arrival_time, temperature NULLS FIRST, humidity NULLS FIRST,
                                            pressure NULLS FIRST, region NULLS FIRST, location NULLS FIRST) AS rn
      FROM sensor_readings WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT sensor_id, temperature, humidity, pressure, "timestamp", region, location, arrival_time AT TIME ZONE 'UTC', batch_id
FROM sensor_readings WHERE sensor_id IS NULL OR "timestamp" IS NULL
