-- AUC and log loss of the stand-in score on labelled region-hours with complete features.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM sensor_readings),
hf AS (SELECT r.region, strftime(event_time, '%Y-%m-%d %H') AS hour, avg(temperature::DOUBLE) AS t, avg(humidity::DOUBLE) AS h, avg(pressure::DOUBLE) AS p
       FROM r JOIN region_zones z ON r.region = z.region
       WHERE event_time IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature) AND humidity IS NOT NULL
         AND NOT isnan(humidity) AND pressure IS NOT NULL AND NOT isnan(pressure)
       GROUP BY 1, 2),
rain AS (
  SELECT region, hour, rainfall_mm AS rainfall FROM (
    SELECT *, row_number() OVER (PARTITION BY region, hour ORDER BY reported_at DESC, rainfall_mm DESC NULLS LAST) AS rn
    FROM rainfall_hourly) WHERE rn = 1),
s AS (SELECT 1.0 / (1.0 + exp(-(-4.0 + 0.02::DOUBLE * (hf.t - 30.0) + 0.04::DOUBLE * hf.h - 0.05::DOUBLE * (hf.p - 1013.0) + 0.08::DOUBLE * rain.rainfall))) AS score, f.flooded AS label
      FROM hf JOIN rain ON rain.region = hf.region AND rain.hour = hf.hour JOIN flood_labels f ON f.region = hf.region AND f.hour = hf.hour
      WHERE rain.rainfall IS NOT NULL),
ps AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM s GROUP BY score),
rk AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM ps)
SELECT (SELECT count(*) FROM s) AS n_rows, (SELECT count(*) FROM s WHERE label = 1) AS n_positive,
       (SELECT sum(pos * (below + 0.5 * neg)) FROM rk) / ((SELECT count(*) FROM s WHERE label = 1) * (SELECT count(*) FROM s WHERE label = 0)) AS auc,
       (SELECT avg(CASE WHEN label = 1 THEN -ln(score) ELSE -ln(1 - score) END) FROM s) AS log_loss
