-- Per candidate delay: readings dropped by a per-region watermark over landing batches, windows emitted and revised.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM sensor_readings),
cal AS (SELECT batch_id, dense_rank() OVER (ORDER BY batch_id) - 1 AS k FROM (SELECT DISTINCT batch_id FROM sensor_readings)),
c AS (SELECT r.region, cal.k, r.event_time, time_bucket(INTERVAL 5 MINUTE, r.event_time) AS window_start
      FROM r JOIN region_zones z ON r.region = z.region JOIN cal ON cal.batch_id = r.batch_id WHERE r.event_time IS NOT NULL),
p AS (SELECT region, k, max(max(event_time)) OVER (PARTITION BY region ORDER BY k RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS progress
      FROM c GROUP BY region, k),
d AS (SELECT unnest([5, 10, 15, 20, 25, 30]) AS delay_minutes),
j AS (SELECT d.delay_minutes, c.region, c.window_start, c.k,
             coalesce(c.window_start + INTERVAL 5 MINUTE <= p.progress - to_minutes(d.delay_minutes), false) AS dropped
      FROM c JOIN p ON p.region = c.region AND p.k = c.k, d),
w AS (SELECT delay_minutes, region, window_start, count(*) AS n_rows, count(*) FILTER (WHERE dropped) AS n_dropped,
             count(DISTINCT k) FILTER (WHERE NOT dropped) AS emissions
      FROM j GROUP BY 1, 2, 3)
SELECT CAST(delay_minutes AS INTEGER) AS delay_minutes, sum(n_rows)::BIGINT AS n_readings, sum(n_dropped)::BIGINT AS n_dropped,
       count(*) FILTER (WHERE emissions > 0) AS n_windows, count(*) FILTER (WHERE emissions > 1) AS n_revised_windows,
       sum(emissions)::BIGINT AS n_emissions
FROM w GROUP BY delay_minutes
