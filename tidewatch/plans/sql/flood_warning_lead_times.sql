-- Runs of flooded hours with the first alert from six hours before their start to their end.
WITH h AS (SELECT DISTINCT region, strptime(hour, '%Y-%m-%d %H') AS h FROM flood_labels WHERE flooded = 1),
i AS (SELECT *, epoch(h) - 3600 * row_number() OVER (PARTITION BY region ORDER BY h) AS run FROM h),
f AS (SELECT region, min(h) AS flood_start, max(h) + INTERVAL 1 HOUR AS flood_end FROM i GROUP BY region, run),
a AS (SELECT region, emitted_at::TIMESTAMP AS raised FROM metric_updates WHERE flood_risk >= 0.8 AND NOT isnan(flood_risk))
SELECT f.region, flood_start, flood_end, min(raised) AS first_alert, (epoch_us(flood_start) - epoch_us(min(raised))) / 1e6 AS lead_seconds
FROM f LEFT JOIN a ON a.region = f.region AND raised >= flood_start - INTERVAL 6 HOUR AND raised < flood_end
GROUP BY f.region, flood_start, flood_end
