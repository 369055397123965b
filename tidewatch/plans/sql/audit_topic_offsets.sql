-- Unbroken runs of offsets per topic partition, with repeated rows and the offsets missing before each run.
WITH o AS (SELECT msg_partition, msg_offset, count(*) AS n FROM reading_messages GROUP BY ALL),
g AS (SELECT *, msg_offset - row_number() OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS run FROM o),
r AS (SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, (sum(n) - count(*))::BIGINT AS n_copies FROM g GROUP BY msg_partition, run)
SELECT *, first_offset - lag(last_offset) OVER (PARTITION BY msg_partition ORDER BY first_offset) - 1 AS missing_before FROM r
