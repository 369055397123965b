-- Per sensor: volume, event span, bad times, rule faults, region texts, last arrival.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM sensor_readings)
SELECT sensor_id, count(*) AS n_readings, min(event_time) AS first_event, max(event_time) AS last_event,
       count(*) FILTER (WHERE event_time IS NULL) AS n_bad_time, count(*) FILTER (WHERE coalesce(isnan(temperature) OR temperature < -50 OR temperature > 70, false)) AS n_out_of_range,
       count(DISTINCT region) AS n_region_texts, max(arrival_time) AT TIME ZONE 'UTC' AS last_arrival
FROM r WHERE sensor_id IS NOT NULL GROUP BY sensor_id
