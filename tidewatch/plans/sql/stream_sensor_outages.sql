-- Silences of over 15 batches per sensor, with the first batch after that limit.
WITH b AS (SELECT DISTINCT batch_id FROM sensor_readings),
h AS (SELECT DISTINCT sensor_id, batch_id FROM sensor_readings WHERE sensor_id IS NOT NULL),
n AS (SELECT *, lead(batch_id) OVER (PARTITION BY sensor_id ORDER BY batch_id) AS resumed FROM h)
SELECT sensor_id, batch_id AS last_batch_id, (SELECT min(b.batch_id) FROM b WHERE b.batch_id > n.batch_id + 15) AS detected_batch_id,
       resumed AS resumed_batch_id
FROM n WHERE coalesce(resumed, (SELECT max(batch_id) FROM b)) > batch_id + 15
