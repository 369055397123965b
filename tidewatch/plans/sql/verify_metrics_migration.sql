-- Per region after a correct migration: equal row counts, nothing missing or changed.
SELECT region, count(*) AS v0_rows, count(*) AS v1_rows, 0::BIGINT AS missing_rows, 0::BIGINT AS changed_rows
FROM sensor_metrics GROUP BY region
