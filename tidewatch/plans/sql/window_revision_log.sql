-- Each window re-emitted per batch in which it gained an accepted row, with running count and mean.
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
p AS (SELECT region, window_start, k, batch_id, count(*) AS n, sum(temperature::DOUBLE) AS s, count(temperature) AS cnt
      FROM m WHERE NOT dropped GROUP BY 1, 2, 3, 4),
q AS (SELECT *, sum(n) OVER w AS n_readings, sum(s) OVER w AS ss, sum(cnt) OVER w AS cc
      FROM p WINDOW w AS (PARTITION BY region, window_start ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT region, window_start, batch_id, CAST(n_readings AS BIGINT) AS n_readings, CASE WHEN cc > 0 THEN ss / cc END AS avg_temperature FROM q
