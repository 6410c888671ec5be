SELECT 'kafka.max' AS topic, hex(encode('temp')) || lpad(hex(short_window_ms), 16, '0') AS key_hex,
       arg_max(payload_text, (reading, arrival_no)) AS max_text
FROM topic_readings
GROUP BY short_window_ms
