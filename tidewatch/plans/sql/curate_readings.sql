-- Distinct readings with a sensor, a real time and a known region; values cleaned.
WITH d AS (
  SELECT sensor_id, temperature, humidity, pressure, "timestamp", region AS text, location.latitude AS latitude, location.longitude AS longitude,
         min(arrival_time) AS first_arrival, count(*) AS n_rows FROM sensor_readings GROUP BY ALL),
t AS (SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time FROM d),
n AS (SELECT lower(trim(nfc_normalize(region))) AS norm, min(region) AS region FROM region_zones GROUP BY 1),
m AS (SELECT t.*, coalesce(e.region, n.region) AS mapped FROM t LEFT JOIN region_zones e ON e.region = t.text
      LEFT JOIN n ON n.norm = lower(trim(nfc_normalize(t.text))))
SELECT sensor_id, event_time, z.region, z.zone, CASE WHEN temperature BETWEEN -50 AND 70 THEN temperature END AS temperature,
       CASE WHEN NOT isnan(humidity) THEN humidity END AS humidity, CASE WHEN NOT isnan(pressure) THEN pressure END AS pressure,
       m.latitude, m.longitude, first_arrival, n_rows
FROM m JOIN region_zones z ON z.region = m.mapped WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
