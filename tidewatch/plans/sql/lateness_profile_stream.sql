-- Exact lateness percentiles of distinct messages: broker time minus the payload's strict event time.
WITH m AS (SELECT DISTINCT ON (msg_partition, msg_offset) * FROM reading_messages),
j AS (SELECT msg_time, try(decode(payload)) AS txt FROM m),
o AS (SELECT msg_time,
             CASE WHEN txt IS NULL OR txt = '' THEN NULL WHEN NOT json_valid(txt) THEN NULL
                  WHEN json_type(txt) <> 'OBJECT' THEN NULL
                  WHEN json_type(txt, '$.timestamp') = 'VARCHAR' THEN json_extract_string(txt, '$.timestamp') END AS ts
      FROM j),
l AS (
  SELECT CAST(floor(epoch(msg_time)) AS BIGINT) - CAST(epoch(try_strptime(ts, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS lateness
  FROM o WHERE regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT quantile_disc(lateness, 0.5) AS median_lateness, quantile_disc(lateness, 0.95) AS p95_lateness,
       quantile_disc(lateness, 0.99) AS p99_lateness, quantile_disc(lateness, 0.999) AS p999_lateness
FROM l
