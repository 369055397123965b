-- Per region: seconds from window end to the first written row, p50, p95 and max.
WITH f AS (SELECT region, hour, "timestamp", min(emitted_at) AS first_emitted FROM metric_updates GROUP BY 1, 2, 3),
l AS (SELECT region, (epoch_us(first_emitted) - epoch_us(strptime("timestamp", '%Y-%m-%d %H:%M:%S') + INTERVAL 5 MINUTE)) / 1000000.0 AS latency FROM f)
SELECT region, count(*) AS n_windows, quantile_disc(latency, 0.5) AS p50_latency_seconds,
       quantile_disc(latency, 0.95) AS p95_latency_seconds, max(latency) AS max_latency_seconds
FROM l GROUP BY region
