-- Scored windows of every mapped region from all distinct valid messages, however late they came.
WITH valid AS ({valid_reading_messages}),
w AS (SELECT region, time_bucket(INTERVAL 5 MINUTE, event_time) AS ws, avg(temperature::DOUBLE) AS t, avg(humidity::DOUBLE) AS h, avg(pressure::DOUBLE) AS p
      FROM valid SEMI JOIN region_zones USING (region) GROUP BY ALL),
rain AS (SELECT DISTINCT ON (region, hour) region, hour, rainfall_mm AS r FROM rainfall_hourly
         ORDER BY region, hour, reported_at DESC, rainfall_mm DESC NULLS LAST)
SELECT w.region, strftime(ws, '%Y-%m-%d %H') AS hour, strftime(ws, '%Y-%m-%d %H:%M:%S') AS "timestamp",
       t::FLOAT AS avg_temperature, h::FLOAT AS avg_humidity, p::FLOAT AS avg_pressure,
       (1 / (1 + exp(-(-4 + 0.02::DOUBLE * (t - 30) + 0.04::DOUBLE * h - 0.05::DOUBLE * (p - 1013) + 0.08::DOUBLE * r))))::FLOAT AS flood_risk
FROM w LEFT JOIN rain ON rain.region = w.region AND rain.hour = strftime(ws, '%Y-%m-%d %H')
