-- Each mapped region's latest scored window, its change from one hour before and its age.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY region, hour, "timestamp"
                                              ORDER BY batch_id DESC, emitted_at DESC, flood_risk DESC NULLS LAST) AS rn
                 FROM metric_updates) WHERE rn = 1 AND flood_risk IS NOT NULL AND NOT isnan(flood_risk)),
s AS (SELECT region, "timestamp", strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS ws, flood_risk FROM latest),
l AS (SELECT DISTINCT ON (region) * FROM s ORDER BY region, ws DESC)
SELECT z.region, z.zone, z.latitude, z.longitude, l."timestamp", l.flood_risk,
       l.flood_risk::DOUBLE - b.flood_risk::DOUBLE AS risk_change,
       CAST(floor((epoch((SELECT max(emitted_at) FROM metric_updates)) - epoch(l.ws) - 300) / 60) AS BIGINT) AS minutes_behind
FROM region_zones z LEFT JOIN l ON l.region = z.region
LEFT JOIN s b ON b.region = l.region AND b.ws = l.ws - INTERVAL 1 HOUR
