-- One landed row per distinct message.
SELECT DISTINCT ON (msg_partition, msg_offset) msg_partition, msg_offset, msg_time AT TIME ZONE 'UTC' AS msg_time, topic, payload
FROM reading_messages
