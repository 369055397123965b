-- Each counted message with its window's risk, and the risk of the window's other messages.
WITH valid AS ({valid_reading_messages}),
m AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS ws FROM valid SEMI JOIN region_zones USING (region)),
a AS (SELECT *, avg(temperature::DOUBLE) OVER w AS t, avg(humidity::DOUBLE) OVER w AS h, avg(pressure::DOUBLE) OVER w AS p,
             avg(temperature::DOUBLE) OVER o AS ot, avg(humidity::DOUBLE) OVER o AS oh, avg(pressure::DOUBLE) OVER o AS op
      FROM m WINDOW w AS (PARTITION BY region, ws),
        o AS (PARTITION BY region, ws ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)),
rain AS (SELECT DISTINCT ON (region, hour) region, hour, rainfall_mm AS r, reported_at FROM rainfall_hourly
         ORDER BY region, hour, reported_at DESC, rainfall_mm DESC NULLS LAST)
SELECT msg_partition, msg_offset, a.region, strftime(ws, '%Y-%m-%d %H') AS hour, strftime(ws, '%Y-%m-%d %H:%M:%S') AS "timestamp", sensor_id,
       1 / (1 + exp(-(-4 + 0.02::DOUBLE * (t - 30) + 0.04::DOUBLE * h - 0.05::DOUBLE * (p - 1013) + 0.08::DOUBLE * r))) AS flood_risk,
       1 / (1 + exp(-(-4 + 0.02::DOUBLE * (ot - 30) + 0.04::DOUBLE * oh - 0.05::DOUBLE * (op - 1013) + 0.08::DOUBLE * r))) AS risk_without,
       reported_at AT TIME ZONE 'UTC' AS rainfall_reported_at
FROM a LEFT JOIN rain ON rain.region = a.region AND rain.hour = strftime(ws, '%Y-%m-%d %H')
