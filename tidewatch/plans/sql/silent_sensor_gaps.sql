-- Gaps over 900 s between a sensor's consecutive distinct event times.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM sensor_readings),
e AS (SELECT DISTINCT sensor_id, event_time FROM r WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL),
g AS (SELECT sensor_id, lag(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS gap_start, event_time AS gap_end FROM e)
SELECT sensor_id, gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds
FROM g WHERE gap_start IS NOT NULL AND epoch(gap_end) - epoch(gap_start) > 900
