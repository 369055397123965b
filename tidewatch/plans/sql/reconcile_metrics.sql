-- Stored windows against recomputed ones, counted by region and day.
WITH s AS ({compact_metric_updates}),
r AS ({flood_risk_batch_recompute}),
b AS (SELECT coalesce(s.region, r.region) AS region, substr(coalesce(s."timestamp", r."timestamp"), 1, 10) AS day,
             s.region IS NULL AS missing, r.region IS NULL AS extra,
             (s.avg_temperature IS DISTINCT FROM r.avg_temperature AND coalesce(abs(s.avg_temperature::DOUBLE - r.avg_temperature) > 0.01, true))
             OR (s.avg_humidity IS DISTINCT FROM r.avg_humidity AND coalesce(abs(s.avg_humidity::DOUBLE - r.avg_humidity) > 0.01, true))
             OR (s.avg_pressure IS DISTINCT FROM r.avg_pressure AND coalesce(abs(s.avg_pressure::DOUBLE - r.avg_pressure) > 0.01, true)) AS differs
      FROM s FULL JOIN r ON s.region = r.region AND s.hour = r.hour AND s."timestamp" = r."timestamp")
SELECT region, day, count(*) FILTER (NOT missing AND NOT extra AND NOT differs) AS n_matching,
       count(*) FILTER (NOT missing AND NOT extra AND differs) AS n_differing,
       count(*) FILTER (missing) AS n_missing, count(*) FILTER (extra) AS n_extra
FROM b GROUP BY ALL
