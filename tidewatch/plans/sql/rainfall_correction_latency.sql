-- Per region: first-report and last-correction delays of rainfall reports after the reported hour ends.
WITH h AS (
  SELECT region, hour, min(reported_at) AS first_at, max(reported_at) AS last_at, count(DISTINCT reported_at) AS times,
         count(*) AS reports, try_strptime(hour, '%Y-%m-%d %H') + INTERVAL 1 HOUR AS hour_end
  FROM rainfall_hourly WHERE regexp_full_match(hour, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}')
  GROUP BY region, hour),
d AS (
  SELECT region, times, reports, CAST(epoch(first_at) AS BIGINT) - CAST(epoch(hour_end) AS BIGINT) AS first_delay,
         CAST(epoch(last_at) AS BIGINT) - CAST(epoch(hour_end) AS BIGINT) AS last_delay
  FROM h WHERE hour_end IS NOT NULL)
SELECT region, count(*) AS n_hours, sum(reports)::BIGINT AS n_reports, count(*) FILTER (WHERE times > 1) AS n_corrected_hours,
       quantile_disc(first_delay, 0.5) AS p50_first_delay_seconds, quantile_disc(first_delay, 0.95) AS p95_first_delay_seconds,
       max(last_delay) AS max_last_delay_seconds
FROM d GROUP BY region
