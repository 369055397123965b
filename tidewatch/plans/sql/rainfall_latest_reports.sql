-- One rainfall value per region and hour: the latest report, larger value on a tie, NULL lowest.
SELECT region, hour, rainfall_mm, reported_at AT TIME ZONE 'UTC' AS reported_at, n_reports FROM (
  SELECT *, row_number() OVER (PARTITION BY region, hour ORDER BY reported_at DESC, rainfall_mm DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY region, hour) AS n_reports
  FROM rainfall_hourly) WHERE rn = 1
