-- As refresh_flood_risk_metrics, without messages whose window ended 15 minutes before the region's newest event at the time.
WITH valid AS ({valid_reading_messages}),
timed AS (SELECT DISTINCT v.*, m.msg_time FROM valid v JOIN reading_messages m USING (msg_partition, msg_offset) SEMI JOIN region_zones z ON z.region = v.region),
per_time AS (SELECT region, msg_time, max(event_time) AS newest FROM timed GROUP BY ALL),
known AS (SELECT region, msg_time, max(newest) OVER (PARTITION BY region ORDER BY msg_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n FROM per_time),
w AS (SELECT region, time_bucket(INTERVAL 5 MINUTE, event_time) AS ws, avg(temperature::DOUBLE) AS t, avg(humidity::DOUBLE) AS h, avg(pressure::DOUBLE) AS p
      FROM timed JOIN known USING (region, msg_time)
      WHERE n IS NULL OR time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE > n - INTERVAL 15 MINUTE GROUP BY ALL),
rain AS (SELECT DISTINCT ON (region, hour) region, hour, rainfall_mm AS r FROM rainfall_hourly
         ORDER BY region, hour, reported_at DESC, rainfall_mm DESC NULLS LAST)
SELECT w.region, strftime(ws, '%Y-%m-%d %H') AS hour, strftime(ws, '%Y-%m-%d %H:%M:%S') AS "timestamp",
       t::FLOAT AS avg_temperature, h::FLOAT AS avg_humidity, p::FLOAT AS avg_pressure,
       (1 / (1 + exp(-(-4 + 0.02::DOUBLE * (t - 30) + 0.04::DOUBLE * h - 0.05::DOUBLE * (p - 1013) + 0.08::DOUBLE * r))))::FLOAT AS flood_risk
FROM w LEFT JOIN rain ON rain.region = w.region AND rain.hour = strftime(ws, '%Y-%m-%d %H')
