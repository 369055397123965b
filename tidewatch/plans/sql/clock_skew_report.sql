-- Sensors with readings stamped ahead of their arrival.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM sensor_readings),
l AS (
  SELECT *, CAST(floor(epoch(arrival_time)) AS BIGINT) - CAST(epoch(event_time) AS BIGINT) AS lateness
  FROM r WHERE event_time IS NOT NULL)
SELECT sensor_id, count(*) FILTER (WHERE lateness < 0) AS n_ahead,
       max(-lateness) FILTER (WHERE lateness < 0) AS max_ahead_seconds, count(*) AS n_readings
FROM l GROUP BY sensor_id HAVING count(*) FILTER (WHERE lateness < 0) > 0
