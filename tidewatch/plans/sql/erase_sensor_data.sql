-- Rows that belong to each sensor of the request, in readings and in raw messages.
WITH asked AS (SELECT unnest([3, 7, 1010, 424242])::INTEGER AS sensor_id),
-- Bytes show as \xNN in the text of a payload: quotes and white space are turned back, others stand as ?.
m AS (SELECT regexp_replace(regexp_replace(replace(payload::VARCHAR, '\x22', '"'), '\\x(09|0A|0B|0C|0D)', ' ', 'g'),
                            '\\x[0-9A-F]{2}', '?', 'g') AS txt FROM reading_messages)
SELECT sensor_id, (SELECT count(*) FROM sensor_readings r WHERE r.sensor_id = asked.sensor_id) AS readings_removed,
       (SELECT count(*) FROM m WHERE regexp_matches(txt, '"sensor_id"\s*:\s*(' || asked.sensor_id || '|"' || asked.sensor_id || '")([,}\s]|$)')) AS messages_removed
FROM asked
