-- Sensors whose readings name two or more normalised regions.
WITH n AS (SELECT sensor_id, lower(trim(nfc_normalize(region))) AS norm FROM sensor_readings
           WHERE sensor_id IS NOT NULL AND region IS NOT NULL),
s AS (SELECT sensor_id, count(DISTINCT norm) AS n_regions, list_sort(list(DISTINCT norm)) AS regions FROM n GROUP BY 1),
v AS (SELECT sensor_id, count(*) AS n_readings FROM sensor_readings WHERE sensor_id IS NOT NULL GROUP BY 1)
SELECT s.sensor_id, s.n_regions, s.regions, v.n_readings FROM s JOIN v USING (sensor_id) WHERE s.n_regions >= 2
