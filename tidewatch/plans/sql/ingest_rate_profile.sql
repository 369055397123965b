-- Per topic partition: distinct messages, peak per second and minute, first and last broker time.
WITH m AS (SELECT DISTINCT ON (msg_partition, msg_offset) * FROM reading_messages),
s AS (SELECT msg_partition, date_trunc('second', msg_time) AS sec, count(*) AS n FROM m GROUP BY 1, 2),
mi AS (SELECT msg_partition, date_trunc('minute', msg_time) AS mnt, count(*) AS n FROM m GROUP BY 1, 2)
SELECT msg_partition, count(*) AS n_messages,
       (SELECT max(n) FROM s WHERE s.msg_partition = m.msg_partition) AS peak_per_second,
       (SELECT max(n) FROM mi WHERE mi.msg_partition = m.msg_partition) AS peak_per_minute,
       min(msg_time) AT TIME ZONE 'UTC' AS first_time, max(msg_time) AT TIME ZONE 'UTC' AS last_time
FROM m GROUP BY msg_partition
