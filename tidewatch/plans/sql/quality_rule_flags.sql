-- Every reading with its two quality-rule flags.
SELECT sensor_id, temperature, humidity, pressure, "timestamp", region, location,
       arrival_time AT TIME ZONE 'UTC' AS arrival_time, batch_id,
       coalesce(isnan(temperature) OR temperature < -50 OR temperature > 70, false) AS temperature_out_of_range, sensor_id IS NULL AS missing_sensor_id
FROM sensor_readings
