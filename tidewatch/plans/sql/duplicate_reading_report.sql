-- Rows, distinct readings, exact repeats and resends.
WITH f AS (SELECT DISTINCT * FROM sensor_readings),
d AS (SELECT DISTINCT sensor_id, temperature, humidity, pressure, "timestamp", region, location FROM sensor_readings)
SELECT (SELECT count(*) FROM sensor_readings) AS n_rows, (SELECT count(*) FROM d) AS n_readings,
       (SELECT count(*) FROM sensor_readings) - (SELECT count(*) FROM f) AS n_exact_repeats,
       (SELECT count(*) FROM f) - (SELECT count(*) FROM d) AS n_resends
