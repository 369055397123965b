-- Coverage of each candidate watermark delay and the smallest delay covering 95%.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM sensor_readings),
l AS (
  SELECT *, CAST(floor(epoch(arrival_time)) AS BIGINT) - CAST(epoch(event_time) AS BIGINT) AS lateness
  FROM r WHERE event_time IS NOT NULL),
d AS (SELECT unnest([5, 10, 15, 20, 25, 30]) AS delay_minutes),
c AS (SELECT CAST(delay_minutes AS INTEGER) AS delay_minutes,
             (SELECT count(*) FILTER (WHERE lateness <= delay_minutes * 60) / count(*) FROM l) AS coverage FROM d)
SELECT delay_minutes, coverage,
       coalesce(delay_minutes = (SELECT min(delay_minutes) FROM c WHERE coverage >= 0.95), false) AS recommended
FROM c
