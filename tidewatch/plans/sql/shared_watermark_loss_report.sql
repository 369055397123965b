-- Per region: drops under its own watermark and under one watermark shared by all regions.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM sensor_readings),
cal AS (SELECT batch_id, dense_rank() OVER (ORDER BY batch_id) - 1 AS k FROM (SELECT DISTINCT batch_id FROM sensor_readings)),
c AS (SELECT r.*, cal.k, time_bucket(INTERVAL 5 MINUTE, r.event_time) AS window_start
      FROM r JOIN region_zones z ON r.region = z.region JOIN cal ON cal.batch_id = r.batch_id WHERE r.event_time IS NOT NULL),
own AS (SELECT region, k, max(max(event_time)) OVER (PARTITION BY region ORDER BY k RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - INTERVAL 15 MINUTE AS wm
        FROM c GROUP BY region, k),
m AS (SELECT c.*, coalesce(c.window_start + INTERVAL 5 MINUTE <= own.wm, false) AS dropped
      FROM c JOIN own ON own.region = c.region AND own.k = c.k),
sh AS (SELECT k, max(max(event_time)) OVER (ORDER BY k RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - INTERVAL 15 MINUTE AS wm
       FROM c GROUP BY k)
SELECT m.region, count(*) AS n_readings, count(*) FILTER (WHERE dropped) AS n_dropped_own,
       count(*) FILTER (WHERE coalesce(m.window_start + INTERVAL 5 MINUTE <= sh.wm, false)) AS n_dropped_shared
FROM m JOIN sh ON sh.k = m.k GROUP BY m.region
