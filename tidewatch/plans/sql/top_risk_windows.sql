-- Ten highest-risk current windows per UTC day.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY region, hour, "timestamp"
                                              ORDER BY batch_id DESC, emitted_at DESC, avg_temperature DESC NULLS LAST,
                                                       avg_humidity DESC NULLS LAST, avg_pressure DESC NULLS LAST,
                                                       flood_risk DESC NULLS LAST) AS rn
                 FROM metric_updates) WHERE rn = 1),
s AS (SELECT CAST(strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS day, region, "timestamp", flood_risk
      FROM latest WHERE flood_risk IS NOT NULL AND NOT isnan(flood_risk)),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY flood_risk DESC, region, "timestamp") AS INTEGER) AS rank FROM s)
SELECT day, rank, region, "timestamp", flood_risk FROM k WHERE rank <= 10
