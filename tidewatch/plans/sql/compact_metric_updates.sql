-- Latest write per window key: greatest batch_id, then latest emitted_at, then the remaining values.
SELECT region, hour, "timestamp", avg_temperature, avg_humidity, avg_pressure, flood_risk, batch_id,
       emitted_at AT TIME ZONE 'UTC' AS emitted_at
FROM (SELECT *, row_number() OVER (PARTITION BY region, hour, "timestamp"
                                   ORDER BY batch_id DESC, emitted_at DESC, avg_temperature DESC NULLS LAST,
                                            avg_humidity DESC NULLS LAST, avg_pressure DESC NULLS LAST,
                                            flood_risk DESC NULLS LAST) AS rn
      FROM metric_updates) WHERE rn = 1
