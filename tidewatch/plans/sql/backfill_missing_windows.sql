-- Stored latest writes, plus recomputed windows whose key was never written.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM sensor_readings),
w AS (SELECT r.region, time_bucket(INTERVAL 5 MINUTE, r.event_time) AS ws, avg(temperature::DOUBLE) AS t,
             avg(humidity::DOUBLE) AS h, avg(pressure::DOUBLE) AS p
      FROM r JOIN region_zones z ON r.region = z.region
      WHERE r.event_time IS NOT NULL AND sensor_id IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL
        AND pressure IS NOT NULL AND location.latitude IS NOT NULL AND location.longitude IS NOT NULL
      GROUP BY 1, 2),
rain AS (
  SELECT region, hour, rainfall_mm AS rainfall FROM (
    SELECT *, row_number() OVER (PARTITION BY region, hour ORDER BY reported_at DESC, rainfall_mm DESC NULLS LAST) AS rn
    FROM rainfall_hourly) WHERE rn = 1),
recomputed AS (
SELECT w.region, strftime(ws, '%Y-%m-%d %H') AS hour, strftime(ws, '%Y-%m-%d %H:%M:%S') AS "timestamp",
       t::FLOAT AS avg_temperature, h::FLOAT AS avg_humidity, p::FLOAT AS avg_pressure,
       CAST(1.0 / (1.0 + exp(-(-4.0 + 0.02::DOUBLE * (t - 30.0) + 0.04::DOUBLE * h - 0.05::DOUBLE * (p - 1013.0) + 0.08::DOUBLE * rain.rainfall))) AS FLOAT) AS flood_risk
FROM w LEFT JOIN rain ON rain.region = w.region AND rain.hour = strftime(ws, '%Y-%m-%d %H')),
latest AS (
  SELECT * EXCLUDE (rn, batch_id, emitted_at) FROM (SELECT *, row_number() OVER (PARTITION BY region, hour, "timestamp"
                                              ORDER BY batch_id DESC, emitted_at DESC, avg_temperature DESC NULLS LAST,
                                                       avg_humidity DESC NULLS LAST, avg_pressure DESC NULLS LAST,
                                                       flood_risk DESC NULLS LAST) AS rn
                 FROM metric_updates) WHERE rn = 1)
SELECT *, false AS backfilled FROM latest
UNION ALL
SELECT *, true FROM recomputed r WHERE NOT EXISTS (
  SELECT 1 FROM latest l WHERE l.region = r.region AND l.hour = r.hour AND l."timestamp" = r."timestamp")
