SELECT partition_id, record_offset, sensor_key AS source_key, window_start_ms,
       row_number() OVER so_far AS update_no,
       arg_max(payload_text, (reading, arrival_no)) OVER so_far AS value_text
FROM sensor_readings
WHERE clock_ms IS NULL OR clock_ms < window_start_ms + 5000000 + 86400000
WINDOW so_far AS (PARTITION BY sensor_key, window_start_ms ORDER BY arrival_no)
