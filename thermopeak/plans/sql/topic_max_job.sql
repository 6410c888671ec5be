SELECT partition_id, record_offset, 'kafka.max' AS topic,
       hex(encode('temp')) || lpad(hex(window_start_ms), 16, '0') AS key_hex,
       arg_max(payload_text, (reading, arrival_no))
           OVER (PARTITION BY window_start_ms ORDER BY arrival_no) AS max_text
FROM retained_readings
