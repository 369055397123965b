-- Runs of back-to-back alerting windows per region.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY region, hour, "timestamp"
                                              ORDER BY batch_id DESC, emitted_at DESC, avg_temperature DESC NULLS LAST,
                                                       avg_humidity DESC NULLS LAST, avg_pressure DESC NULLS LAST,
                                                       flood_risk DESC NULLS LAST) AS rn
                 FROM metric_updates) WHERE rn = 1),
a AS (SELECT region, strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS ws, flood_risk FROM latest WHERE flood_risk >= 0.8),
i AS (SELECT *, epoch(ws) - 300 * row_number() OVER (PARTITION BY region ORDER BY ws) AS island FROM a)
SELECT region, min(ws) AS episode_start, max(ws) + INTERVAL 5 MINUTE AS episode_end, count(*) AS n_windows, max(flood_risk) AS max_risk
FROM i GROUP BY region, island
