-- Per sensor and UTC day: mean offset of its clean temperatures from the mean of the other sensors in its region and hour.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM sensor_readings),
c AS (SELECT r.sensor_id, r.region, strftime(r.event_time, '%Y-%m-%d %H') AS hour, r.temperature::DOUBLE AS t
      FROM r JOIN region_zones z ON r.region = z.region
      WHERE r.event_time IS NOT NULL AND r.sensor_id IS NOT NULL AND r.temperature IS NOT NULL
        AND NOT isnan(r.temperature) AND r.temperature BETWEEN -50 AND 70),
peer AS (
  SELECT a.sensor_id, a.hour, a.t, (SELECT avg(b.t) FROM c b WHERE b.region = a.region AND b.hour = a.hour AND b.sensor_id <> a.sensor_id) AS peer_mean
  FROM c a)
SELECT sensor_id, CAST(substr(hour, 1, 10) AS DATE) AS day, count(*) AS n_readings, avg(t - peer_mean) AS mean_offset,
       abs(avg(t - peer_mean)) >= 2.0 AS drifting
FROM peer WHERE peer_mean IS NOT NULL GROUP BY 1, 2
