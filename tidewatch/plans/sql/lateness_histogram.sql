-- Readings per whole lateness minute and the cumulative share.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM sensor_readings),
l AS (
  SELECT *, CAST(floor(epoch(arrival_time)) AS BIGINT) - CAST(epoch(event_time) AS BIGINT) AS lateness
  FROM r WHERE event_time IS NOT NULL),
h AS (SELECT CAST(floor(lateness / 60) AS BIGINT) AS lateness_minute, count(*) AS n_readings FROM l GROUP BY 1)
SELECT lateness_minute, n_readings,
       sum(n_readings) OVER (ORDER BY lateness_minute) / sum(n_readings) OVER () AS cumulative_share
FROM h
