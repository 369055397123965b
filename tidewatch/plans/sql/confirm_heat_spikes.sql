-- Upward temperature spikes, each with the other sensors that spiked within 15 minutes and 20 km.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM sensor_readings),
d AS (SELECT DISTINCT * FROM r WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
        AND temperature IS NOT NULL AND NOT isnan(temperature) AND temperature BETWEEN -50 AND 70),
w AS (SELECT *, count(*) OVER p AS n, avg(temperature::DOUBLE) OVER p AS mean, stddev_samp(temperature::DOUBLE) OVER p AS std
      FROM d WINDOW p AS (PARTITION BY sensor_id ORDER BY event_time, arrival_time, temperature ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)),
s AS (SELECT row_number() OVER () AS id, sensor_id, event_time, arrival_time, temperature, (temperature - mean) / std AS z,
             radians(location.latitude::DOUBLE) AS lat, radians(location.longitude::DOUBLE) AS lon
      FROM w WHERE n = 12 AND std > 0 AND (temperature - mean) / std > 3
        AND location.latitude IS NOT NULL AND location.longitude IS NOT NULL AND NOT isnan(location.latitude) AND NOT isnan(location.longitude)),
c AS (SELECT a.id, count(DISTINCT b.sensor_id) AS n FROM s a JOIN s b
        ON a.sensor_id <> b.sensor_id AND abs(epoch(a.event_time) - epoch(b.event_time)) <= 900
        AND 2 * 6371 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) <= 20
      GROUP BY a.id)
SELECT sensor_id, event_time, arrival_time AT TIME ZONE 'UTC' AS arrival_time, temperature, z, coalesce(c.n, 0) AS n_confirming
FROM s LEFT JOIN c USING (id)
