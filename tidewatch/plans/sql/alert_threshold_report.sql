-- Contingency counts of nine alert thresholds against observed floods.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY region, hour, "timestamp"
                                              ORDER BY batch_id DESC, emitted_at DESC, flood_risk DESC NULLS LAST) AS rn
                 FROM metric_updates) WHERE rn = 1 AND flood_risk IS NOT NULL AND NOT isnan(flood_risk)),
s AS (SELECT region, hour, max(flood_risk)::DOUBLE AS score FROM latest GROUP BY ALL),
f AS (SELECT DISTINCT l.*, s.score FROM flood_labels l JOIN s ON s.region = l.region AND s.hour = l.hour),
p AS (SELECT CAST(unnest(range(10, 100, 10)) AS INTEGER) AS threshold_percent),
c AS (SELECT threshold_percent,
             (SELECT count(*) FROM f WHERE score >= threshold_percent / 100 AND flooded = 1) AS hits,
             (SELECT count(*) FROM f WHERE score >= threshold_percent / 100 AND flooded = 0) AS false_alarms,
             (SELECT count(*) FROM f WHERE score < threshold_percent / 100 AND flooded = 1) AS misses FROM p),
r AS (SELECT *, hits / nullif(hits + misses, 0) AS detection_rate, false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio,
             hits / nullif(hits + misses + false_alarms, 0) AS success_index FROM c)
SELECT *, coalesce(threshold_percent = (SELECT threshold_percent FROM r WHERE success_index IS NOT NULL
                                        ORDER BY success_index DESC, threshold_percent LIMIT 1), false) AS recommended
FROM r
