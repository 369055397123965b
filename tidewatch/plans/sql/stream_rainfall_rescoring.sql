-- Every stored window after each rainfall report of its region and hour, with the risk just before.
WITH latest AS (SELECT DISTINCT ON (region, hour, "timestamp") * FROM metric_updates
                ORDER BY region, hour, "timestamp", batch_id DESC, emitted_at DESC, avg_temperature DESC NULLS LAST,
                         avg_humidity DESC NULLS LAST, avg_pressure DESC NULLS LAST, flood_risk DESC NULLS LAST),
reports AS (SELECT region, hour, reported_at, max(rainfall_mm) AS rainfall FROM rainfall_hourly GROUP BY ALL),
scored AS (SELECT region, hour, "timestamp", reported_at, rainfall, flood_risk AS stored_risk,
                  (1 / (1 + exp(-(-4 + 0.02::DOUBLE * (avg_temperature::DOUBLE - 30) + 0.04::DOUBLE * avg_humidity::DOUBLE
                                  - 0.05::DOUBLE * (avg_pressure::DOUBLE - 1013) + 0.08::DOUBLE * rainfall))))::FLOAT AS risk
           FROM latest JOIN reports USING (region, hour))
SELECT region, hour, "timestamp", reported_at, rainfall,
       CASE WHEN row_number() OVER w = 1 THEN stored_risk ELSE lag(risk) OVER w END AS previous_risk, risk AS flood_risk
FROM scored WINDOW w AS (PARTITION BY region, hour, "timestamp" ORDER BY reported_at)
