-- Final scored metrics of three regions sharing one watermark in one stream.
WITH m AS (SELECT DISTINCT ON (msg_partition, msg_offset) * FROM reading_messages),
j AS (SELECT *, try(decode(payload)) AS txt FROM m),
o AS (SELECT *, CASE WHEN txt IS NULL OR txt = '' THEN false WHEN NOT json_valid(txt) THEN false
                     ELSE json_type(txt) = 'OBJECT' END AS obj FROM j),
t AS (SELECT *,
        CASE WHEN obj THEN json_type(txt, '$.sensor_id') END AS t_sid,
        CASE WHEN obj THEN json_type(txt, '$.temperature') END AS t_t,
        CASE WHEN obj THEN json_type(txt, '$.humidity') END AS t_h,
        CASE WHEN obj THEN json_type(txt, '$.pressure') END AS t_p,
        CASE WHEN obj THEN json_type(txt, '$.timestamp') END AS t_ts,
        CASE WHEN obj THEN json_type(txt, '$.region') END AS t_r,
        CASE WHEN obj THEN json_type(txt, '$.location.latitude') END AS t_lat,
        CASE WHEN obj THEN json_type(txt, '$.location.longitude') END AS t_lon
      FROM o),
f AS (SELECT msg_partition, msg_offset, msg_time,
        CASE WHEN t_sid IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(txt, '$.sensor_id') AS INTEGER) END AS sensor_id,
        CASE WHEN t_t IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(txt, '$.temperature') AS FLOAT)
             WHEN t_t = 'VARCHAR' AND json_extract_string(txt, '$.temperature') = 'NaN' THEN 'NaN'::FLOAT END AS temperature,
        CASE WHEN t_h IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(txt, '$.humidity') AS FLOAT)
             WHEN t_h = 'VARCHAR' AND json_extract_string(txt, '$.humidity') = 'NaN' THEN 'NaN'::FLOAT END AS humidity,
        CASE WHEN t_p IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(txt, '$.pressure') AS FLOAT)
             WHEN t_p = 'VARCHAR' AND json_extract_string(txt, '$.pressure') = 'NaN' THEN 'NaN'::FLOAT END AS pressure,
        CASE WHEN t_ts = 'VARCHAR' THEN json_extract_string(txt, '$.timestamp') END AS ts,
        CASE WHEN t_r = 'VARCHAR' THEN json_extract_string(txt, '$.region') END AS region,
        CASE WHEN t_lat IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(txt, '$.location.latitude') AS FLOAT) END AS latitude,
        CASE WHEN t_lon IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(txt, '$.location.longitude') AS FLOAT) END AS longitude
      FROM t),
v AS (SELECT *, CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S') END AS event_time FROM f),
valid AS (SELECT * FROM v WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL
            AND pressure IS NOT NULL AND region IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
            AND event_time IS NOT NULL),
cal AS (SELECT minute, dense_rank() OVER (ORDER BY minute) - 1 AS k FROM (SELECT DISTINCT date_trunc('minute', msg_time) AS minute FROM m)),
kept AS (SELECT valid.*, cal.k, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start FROM valid
         JOIN cal ON cal.minute = date_trunc('minute', valid.msg_time) WHERE region IN ('Meruna', 'Tavelo', 'Kirasan')),
wm AS (SELECT k, max(max(event_time)) OVER (PARTITION BY 1 ORDER BY k RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - INTERVAL 15 MINUTE AS wm
       FROM kept GROUP BY k),
acc AS (SELECT kept.* FROM kept JOIN wm ON wm.k = kept.k 
        WHERE NOT coalesce(kept.window_start + INTERVAL 5 MINUTE <= wm.wm, false)),
w AS (SELECT region, window_start AS ws, avg(temperature::DOUBLE) AS t, avg(humidity::DOUBLE) AS h, avg(pressure::DOUBLE) AS p FROM acc GROUP BY 1, 2),
rain AS (
  SELECT region, hour, rainfall_mm AS rainfall FROM (
    SELECT *, row_number() OVER (PARTITION BY region, hour ORDER BY reported_at DESC, rainfall_mm DESC NULLS LAST) AS rn
    FROM rainfall_hourly) WHERE rn = 1)
SELECT w.region, strftime(ws, '%Y-%m-%d %H') AS hour, strftime(ws, '%Y-%m-%d %H:%M:%S') AS "timestamp",
       t::FLOAT AS avg_temperature, h::FLOAT AS avg_humidity, p::FLOAT AS avg_pressure,
       CAST(1.0 / (1.0 + exp(-(-4.0 + 0.02::DOUBLE * (t - 30.0) + 0.04::DOUBLE * h - 0.05::DOUBLE * (p - 1013.0) + 0.08::DOUBLE * rain.rainfall))) AS FLOAT) AS flood_risk
FROM w LEFT JOIN rain ON rain.region = w.region AND rain.hour = strftime(ws, '%Y-%m-%d %H')
